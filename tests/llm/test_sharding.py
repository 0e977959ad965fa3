"""Shards of a table, against the permutation of single row numbers."""

import pytest
from pyspark.sql import functions as F

from cowrie.llm import sharding

ROWS = "doc_id long, text string, shard string, file string, row_number long, doc long"


def stored(spark, tmp_path, rows, files=3):
    """The rows as Parquet files, with columns named like the operator's own."""
    path = str(tmp_path / "table")
    spark.createDataFrame(rows, ROWS).repartition(files).write.parquet(path)
    return spark.read.schema(ROWS).parquet(path)


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 12, 17, 1000, 1025])
def test_permutation(spark, rows):
    shuffle = sharding.Shuffle(rows, seed=7)
    places = [shuffle.place(i) for i in range(rows)]
    assert sorted(places) == list(range(rows))
    assert [shuffle.row(p) for p in places] == list(range(rows))
    column = spark.range(rows).select("id", shuffle.places(F.col("id")).alias("place"))
    assert {r.id: r.place for r in column.collect()} == dict(enumerate(places))


def test_seeds_and_neighbours():
    places = [[sharding.Shuffle(5000, seed).place(i) for i in range(5000)] for seed in (0, 1)]
    assert sum(a == b for a, b in zip(*places)) < 20
    # Neighbours end up as far apart as random numbers: a third of the range on average.
    gaps = [abs(a - b) for a, b in zip(places[0], places[0][1:])]
    assert 0.3 < sum(gaps) / len(gaps) / 5000 < 0.37


def test_longest_walk_covers_all_rows():
    for rows in range(1, 200):
        shuffle = sharding.Shuffle(rows, seed=rows)
        for row in range(rows):
            steps, at = 0, shuffle.permuted(row)
            while at >= rows:
                steps, at = steps + 1, shuffle.permuted(at)
            assert steps <= shuffle.longest_walk


def test_shards_of_odd_rows(spark, tmp_path):
    rows = [(i % 5 or None, (None, "", "ä" * 30_000, "same")[i % 4], "x", "y", i, 0) for i in range(103)]
    table = stored(spark, tmp_path, rows)
    placed = sharding.shuffled_shards(table, 4, seed=3)
    assert sorted(placed.columns) == sorted([*table.columns, "slot"])
    got = placed.collect()
    assert sorted((r.row_number, r.doc_id, r.text) for r in got) == sorted((r[4], r[0], r[1]) for r in rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert sorted(map(len, slots.values())) == [25, 26, 26, 26]
    again = sharding.shuffled_shards(table, 4, seed=3)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_empty_table(spark, tmp_path):
    assert sharding.shuffled_shards(stored(spark, tmp_path, [], 1), 4).count() == 0


def test_written_shards_hold_their_slots_in_order(spark, tmp_path):
    table = stored(spark, tmp_path, [(i, "t", "x", "y", i, 0) for i in range(200)])
    placed = sharding.shuffled_shards(table, 3)
    path = tmp_path / "shards"
    sharding.write_shards(placed, str(path), tasks=4)
    for shard in range(3):
        files = sorted((path / f"shard={shard}").glob("*.parquet"))
        slots = [r.slot for f in files for r in spark.read.parquet(str(f)).collect()]
        assert slots == list(range(len(slots))) and len(slots) in (66, 67)


def test_document_shards(spark, sf_small):
    rows = sharding.document_shards(spark, sf_small).collect()
    assert len(rows) == 200 and {r.shard for r in rows} == set(range(16)) and {r.law for r in rows} == {"rows"}
