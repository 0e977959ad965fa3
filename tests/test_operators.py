"""Multi-row behaviour of the relational operators on small made-up tables."""

import random

from pyspark.sql import functions as F

from cowrie.operators.checks import duplicate_values, null_count
from cowrie.operators.dedup import drop_exact_repeats, latest_per_key
from cowrie.operators.graph import bfs_depth, connected_components
from cowrie.operators.incremental import mark_value, newer_than, upsert
from cowrie.operators.joins import enrich


def bag(df):
    return sorted(tuple(r) for r in df.collect())


def _dim(spark):
    # Raw ids 'U1', 'U2', ' U2 ', ' ' and NULL: after trimming and dropping the
    # NULL the dimension holds U1, U2 twice and the blank id.
    rows = [("U1", "ada", "NG"), ("U2", "bo", "GH"), ("U2", "bo2", "GH"), ("", "blank", "KE")]
    return spark.createDataFrame(rows, "user_id string, username string, country string")


def test_enrich_keeps_unknown_and_multiplies_duplicates(spark):
    facts = spark.createDataFrame(
        [("t1", "U1"), ("t2", "u1"), ("t3", "U9"), ("t4", None), ("t5", "U2"), ("t6", "")],
        "txn string, user_id string",
    )
    out = enrich(facts, _dim(spark), "user_id", "user_id", {"username": "username"})
    got = sorted(((r.txn, r.username or "") for r in out.collect()))
    assert got == sorted([("t1", "ada"), ("t2", ""), ("t3", ""), ("t4", ""), ("t5", "bo"), ("t5", "bo2"), ("t6", "blank")])


def test_self_transfer_pairs_every_copy(spark):
    from cowrie.plans.facts import p2p_fact

    staged = spark.createDataFrame(
        [("p1", "U2", "U2", None, "NGN", None, "completed", None, None)],
        "txn_id string, sender_id string, receiver_id string, amount_num decimal(38,18), currency_norm string, "
        "fee_num decimal(38,18), status_norm string, created_at_ts timestamp_ntz, completed_at_ts timestamp_ntz",
    )
    dim = _dim(spark).withColumn("account_type", F.lit("individual"))
    assert p2p_fact(staged, dim).count() == 4


def test_enrich_of_busy_and_missing_references(spark):
    rng = random.Random(7)
    # Made-up skewed references: one hot merchant, many NULLs, a long tail.
    refs = ["HOT"] * 400 + [None] * 200 + [f"U{rng.randint(0, 50)}" for _ in range(400)]
    facts = spark.createDataFrame([(i, r) for i, r in enumerate(refs)], "txn int, user_id string")
    dim_rows = [("HOT", "merchant"), ("HOT", "merchant-copy")] + [(f"U{i}", f"name{i}") for i in range(0, 60, 2)]
    dim = spark.createDataFrame(dim_rows, "user_id string, username string")
    plain = facts.join(dim.withColumnRenamed("user_id", "k"), facts.user_id == F.col("k"), "left").select(
        "txn", "user_id", "username"
    )
    salted = enrich(facts, dim, "user_id", "user_id", {"username": "username"})
    assert bag(salted.fillna("~")) == bag(plain.fillna("~"))
    assert salted.count() == 400 * 2 + 200 + 400


def test_incremental_scenario(spark):
    schema = "k string, c int, v string"
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "old"), (None, 2, "old")], schema)
    source = spark.createDataFrame(
        [("a", 3, "new"), ("b", 2, "changed"), ("c", 1, "late"), ("d", None, "nocursor"),
         ("e", 4, "x"), ("e", 5, "y"), (None, 6, "nullkey")],
        schema,
    )
    mark = mark_value(target, "c")
    assert mark == 2
    batch = newer_than(source, "c", mark)
    result = upsert(target, batch, "k")
    assert bag(result.fillna("~", ["k"])) == sorted(
        [("a", 3, "new"), ("b", 2, "old"), ("~", 2, "old"), ("e", 4, "x"), ("e", 5, "y"), ("~", 6, "nullkey")]
    )
    # A repeat run over the same source changes nothing.
    again = upsert(result, newer_than(source, "c", mark_value(result, "c")), "k")
    assert bag(again.fillna("~", ["k"])) == bag(result.fillna("~", ["k"]))
    # An empty target takes every source row with a cursor.
    empty = spark.createDataFrame([], schema)
    assert newer_than(source, "c", mark_value(empty, "c")).count() == 6


def test_upsert_with_a_hot_repeated_key(spark):
    # Made-up target where one key holds most rows, plus NULL keys.
    rows = [("hot", i) for i in range(300)] + [(None, i) for i in range(50)] + [(f"k{i}", i) for i in range(50)]
    target = spark.createDataFrame(rows, "k string, c int")
    batch = spark.createDataFrame([("hot", 1000), ("k3", 1001), ("new", 1002)], "k string, c int")
    out = upsert(target, batch, "k")
    got = out.groupBy("k").count().fillna("~", ["k"])
    counts = {r.k: r["count"] for r in got.collect()}
    assert counts["hot"] == 1 and counts["k3"] == 1 and counts["new"] == 1 and counts["~"] == 50
    assert out.count() == 50 + 49 + 3


def test_starter_table_checks(spark):
    starter = spark.createDataFrame([(1,), (None,)], "id int")
    assert duplicate_values(starter, "id").count() == 0
    assert null_count(starter, "id").first()["null_rows"] == 1
    filtered = starter.where(F.col("id") == 1)
    assert filtered.count() == 1
    assert duplicate_values(filtered, "id").count() == 0
    assert null_count(filtered, "id").first()["passed"]


def test_drop_exact_repeats_and_latest(spark):
    rows = [("k", "a", None), ("k", "a", None), ("k", None, "a"), (None, "x", "y"), (None, "x", "y")]
    df = spark.createDataFrame(rows, "key string, p string, q string")
    # ('k','a',NULL) and ('k',NULL,'a') differ; NULL never shifts position.
    assert drop_exact_repeats(df).count() == 3
    versions = spark.createDataFrame(
        [("k", 1, "v1"), ("k", 3, "v3"), ("k", 2, "v2"), ("j", None, "j1"), (None, 9, "n1"), (None, 9, "n2")],
        "key string, t int, v string",
    )
    got = bag(latest_per_key(versions, "key", [F.col("t")]).fillna("~", ["key"]))
    assert got == sorted([("k", 3, "v3"), ("j", None, "j1"), ("~", 9, "n1"), ("~", 9, "n2")], key=lambda r: (r[0], r[2]))


def _components_brute(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = [f"v{i:03d}" for i in range(120)]
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(90)]
    edges += [("v001", "v001"), ("v000", "v119")]  # a self-loop and a long link
    used = sorted({v for e in edges for v in e})
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(x,) for x in used], "id string")
    got = {r.id: (r.component, r.size) for r in connected_components(v, e).collect()}
    assert got == _components_brute(edges, used)


def test_bfs_depth_with_loops(spark):
    # r -> a -> b -> c, r2 -> c, and a loop x <-> y with z hanging off it.
    edges = [("r", "a"), ("a", "b"), ("b", "c"), ("r2", "c"), ("x", "y"), ("y", "x"), ("y", "z")]
    e = spark.createDataFrame(edges, "parent string, child string")
    v = spark.createDataFrame([(x,) for x in "r a b c r2 x y z".split()], "id string")
    got = {r.id: r.depth for r in bfs_depth(v, e).collect()}
    assert got == {"r": 0, "a": 1, "b": 2, "c": 1, "r2": 0, "x": None, "y": None, "z": None}
