"""Versioned Parquet tables on any Hadoop-compatible file system.

Plain Parquet has no transactions, so a table is a folder of immutable
versions::

    <root>/<table>/v000001-<token>/part-*.parquet
    <root>/<table>/v000002-<token>/...

A write always goes to a fresh version folder.  Spark's output committer
creates ``_SUCCESS`` in that folder only after every task has committed, and
readers take the newest version that has it.  A failed or interrupted write
therefore never becomes visible and the previous version stays intact.  The
only in-place change is :meth:`TableStore.replace_partitions`, which relies on
Spark's dynamic partition overwrite to swap chosen partition folders.

Old versions are kept; removing them is an operational choice left to the
owner of the storage.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
#: Holds a version's schema, which a version without rows has no other place for.
SCHEMA_FILE = "_schema.json"
#: The value in the name of the partition folder that holds rows without one.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Partitions that are copied at once.
COPIED_AT_ONCE = 8


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(jpath)]


def version_number(version: str) -> int:
    """The number in a version folder's name ``v<number>-<token>``."""
    return int(version[1:].partition("-")[0])


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    if not path_exists(spark, path):
        return None
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_marker(spark: SparkSession, folder: str) -> None:
    """Delete the success marker of a folder this process just wrote (used to
    rehearse an interrupted write)."""
    fs, jpath = _fs(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")
    fs.delete(jpath, False)


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint directory.

    Lineage is cut and intermediate tables are written there, so on a cluster
    it must be shared storage that every executor can reach.  Only a local
    session (tests, a laptop) without one gets a fresh temporary folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
            )
        configured = tempfile.mkdtemp(prefix="cowrie-work-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared work directory for one run."""
    base = shared_work_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared work directory and read
    it back.  This cuts the lineage of a wide or expensive result: a lost
    executor costs a reread instead of a recomputation."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class TableStore:
    """Named, versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[str]:
        found = [v for v in list_dir(self.spark, self.table_dir(name)) if v.startswith("v")]
        return sorted(found, key=lambda v: (version_number(v), v))

    def current_version(self, name: str) -> str | None:
        """Path of the newest complete version, or None if there is none."""
        for version in reversed(self._versions(name)):
            folder = f"{self.table_dir(name)}/{version}"
            if path_exists(self.spark, f"{folder}/{SUCCESS_MARKER}"):
                return folder
        return None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame | None:
        folder = self.current_version(name)
        if folder is None:
            return None
        schema = read_text(self.spark, f"{folder}/{SCHEMA_FILE}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType.fromJson(json.loads(schema)))
        return reader.parquet(folder)

    def new_version_path(self, name: str) -> str:
        versions = self._versions(name)
        seq = version_number(versions[-1]) + 1 if versions else 1
        return f"{self.table_dir(name)}/v{seq:06d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version of ``name`` and return its folder.
        The version becomes current only once the write has committed."""
        path = self.new_version_path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        write_text(self.spark, f"{path}/{SCHEMA_FILE}", df.schema.json())
        return path

    def write_beside(self, df: DataFrame, name: str, partition: str, kept: Callable[[Column], DataFrame]) -> str:
        """Write ``df`` and the rows ``kept`` of the current version as the next one.

        ``kept`` gets the condition of one partition and returns its rows.  Each partition
        is written to its own folder, so its rows needn't be sorted, however many there
        are.  ``df`` comes last, and only with it the version becomes current."""
        path = self.new_version_path(name)

        def copy(folder: str) -> None:
            value = folder.partition("=")[2]
            value = F.lit(None if value == NULL_PARTITION else value).cast(df.schema[partition].dataType)
            kept(F.col(partition).eqNullSafe(value)).drop(partition).write.parquet(f"{path}/{folder}")

        folders = [folder for folder in list_dir(self.spark, self.current_version(name)) if folder.startswith(f"{partition}=")]
        with ThreadPoolExecutor(COPIED_AT_ONCE) as pool:
            list(pool.map(copy, folders))
        df.write.mode("append").partitionBy(partition).parquet(path)
        write_text(self.spark, f"{path}/{SCHEMA_FILE}", df.schema.json())
        return path

    def replace_partitions(self, df: DataFrame, name: str, partition_by: list[str]) -> str:
        """Overwrite, in the current version, only the partitions present in
        ``df``; every other partition folder is left untouched."""
        folder = self.current_version(name)
        if folder is None:
            raise FileNotFoundError(f"table {name} has no complete version")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(folder)
        )
        return folder

