"""Table-store behaviour of the loads: versions, partial writes, backfills."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cowrie.jobs.reports import in_dollars
from cowrie.operators.incremental import mark_value, newer_than
from cowrie.plans import facts as FX
from cowrie.plans import star
from cowrie.plans.conversions import BadValueError, conversion_rules
from cowrie.plans.star import STAR_TABLES, StarBuilder
from cowrie.sources.raw import read_source
from cowrie.sources.tables import TableStore, new_run_dir, remove_marker


def files_by_partition(folder: str) -> dict[str, dict[str, float]]:
    folder = folder.removeprefix("file:")
    out = {}
    for entry in os.listdir(folder):
        path = os.path.join(folder, entry)
        if entry.startswith("created_month=") and os.path.isdir(path):
            out[entry] = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path)}
    return out


def test_backfill_rewrites_only_the_chosen_month(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "backfill-test"))
    builder = StarBuilder(spark, sf_small, store, as_of="2025-01-01")
    builder.run(facts=(FX.VAS,))
    folder = store.current_version(FX.VAS.table)
    before = files_by_partition(folder)
    rows_before = builder.read_fact(FX.VAS).count()
    builder.rebuild_month(FX.VAS, "2024-03", store.read("dim_user"))
    after = files_by_partition(folder)
    assert store.current_version(FX.VAS.table) == folder
    for partition, files in before.items():
        if partition != "created_month=2024-03-01":
            assert after[partition] == files
    assert after["created_month=2024-03-01"] != before["created_month=2024-03-01"]
    assert builder.read_fact(FX.VAS).count() == rows_before


def test_partial_version_is_never_read(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "partial-test"))
    first = spark.range(3).withColumn("v", F.lit("complete"))
    store.write(first, "t")
    partial = store.write(spark.range(5).withColumn("v", F.lit("partial")), "t")
    remove_marker(spark, partial)
    assert sorted(r.v for r in store.read("t").collect()) == ["complete"] * 3


def test_incremental_run_after_first_build_is_idempotent(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "idempotent-test"))
    StarBuilder(spark, sf_small, store, as_of="2025-01-01", landed_before="2024-07-01 00:00:00").run()
    builder = StarBuilder(spark, sf_small, store, as_of="2025-01-01")
    first = builder.run()
    assert set(first.values()) <= {"rebuilt", "incremental", "unchanged"}
    second = builder.run()
    assert {t: a for t, a in second.items() if t != "dim_user"} == {spec.table: "unchanged" for spec in FX.FACTS}


@pytest.mark.parametrize("most_keys", [0, 500_000])
def test_large_facts_are_copied_month_by_month(spark, sf_small, monkeypatch, most_keys):
    """The copied rows aren't sorted, and the fact is the same as ever."""
    facts = []
    for most_rows in (1_000_000, 0):
        monkeypatch.setattr(star, "SORTED_ROWS", most_rows)
        monkeypatch.setattr(star, "BROADCAST_KEYS", most_keys)
        store = TableStore(spark, new_run_dir(spark, "copy-test"))
        StarBuilder(spark, sf_small, store, as_of="2025-01-01", landed_before="2024-07-01").run(facts=(FX.P2P,))
        first = files_by_partition(store.current_version(FX.P2P.table))
        builder = StarBuilder(spark, sf_small, store, as_of="2025-01-01")
        # Looking back over a month, the load replaces stored rows too.
        assert builder.run(facts=(FX.P2P,), lookback=dt.timedelta(days=40))[FX.P2P.table] == "incremental"
        facts.append(Counter(store.read(FX.P2P.table).collect()))
    assert facts[0] == facts[1]
    # Each month's folder was written by a job of its own, which leaves a marker.
    second = files_by_partition(store.current_version(FX.P2P.table))
    assert all("_SUCCESS" in second[month] for month in first)


def test_raw_tables_may_be_folders_without_suffix(spark, sf_small):
    from cowrie.sources.raw import read_source

    landing = new_run_dir(spark, "landing-test")
    read_source(spark, sf_small, "raw_vas_transactions").write.parquet(f"{landing}/raw_vas_transactions")
    assert read_source(spark, landing, "raw_vas_transactions").count() == read_source(
        spark, sf_small, "raw_vas_transactions"
    ).count()


def test_schema_validation_reports_and_stops(spark, sf_small):
    import pytest

    from cowrie.sources.raw import MissingColumnsError, read_source, validate_raw_tables
    from cowrie.sources.schemas import RAW_TABLES

    landing = new_run_dir(spark, "schema-test")
    for table in RAW_TABLES:
        df = read_source(spark, sf_small, table)
        if table == "raw_p2p_transactions":
            df = df.drop("fee_bearer").withColumn("Extra_Col", F.lit(1))
        df.write.parquet(f"{landing}/{table}.parquet")
    issues = {(r.source_table, r.column_name, r.issue) for r in validate_raw_tables(spark, landing).collect()}
    assert issues == {
        ("raw_p2p_transactions", "fee_bearer", "missing"),
        ("raw_p2p_transactions", "Extra_Col", "unexpected"),
    }
    with pytest.raises(MissingColumnsError):
        validate_raw_tables(spark, landing, stop_on_missing=True)
    assert validate_raw_tables(spark, sf_small).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Africa/Lagos", "America/Sao_Paulo", "Asia/Tokyo"])
def test_timestamp_mark_ignores_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        at = "SELECT timestamp_ntz'2024-03-01 {}' AS at"
        target = spark.sql(at.format("12:00:00"))
        rows = spark.sql(" UNION ALL ".join(at.format(t) for t in ("10:30:00", "12:00:00", "12:00:01", "12:30:00")))
        newer = newer_than(rows, "at", mark_value(target, "at"))
        assert sorted(str(r.at)[11:] for r in newer.collect()) == ["12:00:01", "12:30:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_load_after_an_empty_first_build(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "empty-first"))
    StarBuilder(spark, sf_small, store, as_of="2025-01-01", landed_before="1990-01-01 00:00:00").run(facts=(FX.VAS,))
    builder = StarBuilder(spark, sf_small, store, as_of="2025-01-01")
    assert builder.read_fact(FX.VAS).count() == 0
    assert builder.run(facts=(FX.VAS,))[FX.VAS.table] == "incremental"
    staged = builder.staged(FX.VAS.source).where(F.col(FX.VAS.staged_cursor).isNotNull())
    assert builder.read_fact(FX.VAS).select("vas_id").distinct().count() == staged.select("vas_id").distinct().count()


def test_versions_are_ordered_by_number(spark):
    store = TableStore(spark, new_run_dir(spark, "numbers"))
    for number in (999_998, 999_999, 1_000_000, 1_000_001):
        spark.range(1).select(F.lit(number).alias("n")).write.parquet(f"{store.table_dir('t')}/v{number:06d}-batch")
    assert store.read("t").first().n == 1_000_001
    assert "/v1000002-" in store.new_version_path("t")


def test_backfill_of_a_month_without_rows_removes_the_old_ones(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "vanished"))
    builder = StarBuilder(spark, sf_small, store, as_of="2025-01-01")
    builder.run(facts=(FX.VAS,))
    month = F.date_format("created_at", "yyyy-MM")
    before = {r[0]: r[1] for r in builder.read_fact(FX.VAS).groupBy(month).count().collect()}
    assert before["2024-03"] > 0
    emptied = StarBuilder(spark, sf_small, store, as_of="2025-01-01", landed_before="1990-01-01 00:00:00")
    emptied.rebuild_month(FX.VAS, "2024-03", store.read("dim_user"))
    after = {r[0]: r[1] for r in builder.read_fact(FX.VAS).groupBy(month).count().collect()}
    del before["2024-03"]
    assert after == before


def test_dollar_amounts(spark):
    rows = spark.sql(
        """SELECT id AS txn_id, 's' AS sender_id, 'r' AS receiver_id, cur AS currency_norm, 'completed' AS status_norm,
        cast(amount AS decimal(38,18)) AS amount_num, cast(1 AS decimal(38,18)) AS fee_num,
        cast(rate AS decimal(38,18)) AS exchange_rate_num, timestamp_ntz'2024-01-01' AS created_at_ts
        FROM VALUES (1, 'NGN', 1000, 1500), (2, 'NGN', 1000, 1), (3, 'USDT', 7, 1), (4, 'GHS', 7, 12), (5, 'NGN', 5, NULL)
        AS t(id, cur, amount, rate)"""
    )
    got = {r.txn_id: (r.conversion, r.amount_usd) for r in in_dollars(rows).collect()}
    assert got[1][0] == "ngn_per_usd_rate" and abs(got[1][1] - Decimal(2) / 3) < Decimal("1e-15")
    assert got[2] == ("no_rate", None) and got[5] == ("no_rate", None)
    assert got[3] == ("already_usd", 7) and got[4] == ("unsupported_currency", None)


def landed(spark, sf_small, tmp_path, changes=()):
    """A copy of the small tables without unconvertible values, then with the ``changes``
    (table, column, value, condition) made."""
    for name, rules in conversion_rules().items():
        raw = read_source(spark, sf_small, name)
        for column, rule in rules:
            raw = raw.withColumn(column, F.when(~F.coalesce(rule.failed, F.lit(False)), F.col(column)))
        for table, column, value, condition in changes:
            if table == name:
                raw = raw.withColumn(column, F.when(F.expr(condition), F.lit(value)).otherwise(F.col(column)))
        raw.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_strict_load_stops_single_tables(spark, sf_small, tmp_path):
    store = TableStore(spark, new_run_dir(spark, "strict-test"))
    StarBuilder(spark, sf_small, store, as_of="2025-01-01").run()
    before = {name: store.current_version(name) for name in STAR_TABLES}
    # Columns that no table keeps, and users without an id, never stop a load.
    location = landed(spark, sf_small, tmp_path, [
        ("raw_users", "account_balance", "N/A", "true"), ("raw_users", "created_at", "31/02/2024 00:00:00", "user_id IS NULL"),
        ("raw_p2p_transactions", "exchange_rate", "N/A", "true"), ("raw_onchain_txn", "amount", "N/A", "status = 'pending'"),
    ])
    builder = StarBuilder(spark, location, store, as_of="2025-01-01")
    actions = builder.run(full_refresh=True, strict=True)
    assert {name for name, action in actions.items() if action == "stopped"} == {FX.ONCHAIN.table}
    assert store.current_version(FX.ONCHAIN.table) == before[FX.ONCHAIN.table]
    assert all(store.current_version(name) != before[name] for name in STAR_TABLES if name != FX.ONCHAIN.table)
    error = builder.stopped[FX.ONCHAIN.table]
    assert error.rows == read_source(spark, sf_small, "raw_onchain_txn").where("status = 'pending'").count()
    assert all(part in str(error) for part in (FX.ONCHAIN.table, "'N/A'", "amount"))
    assert StarBuilder(spark, location, store, as_of="2025-01-01").run(full_refresh=True)[FX.ONCHAIN.table] == "first_build"


def test_strict_load_without_a_stored_dimension(spark, sf_small, tmp_path):
    location = landed(spark, sf_small, tmp_path, [("raw_users", "updated_at", "31/02/2024 00:00:00", "true")])
    store = TableStore(spark, new_run_dir(spark, "strict-empty"))
    with pytest.raises(BadValueError, match="dim_user.*updated_at"):
        StarBuilder(spark, location, store, as_of="2025-01-01").run(strict=True)
    assert not any(store.exists(name) for name in STAR_TABLES)
