"""Physical plan checks: the jobs stay inside the JVM, staging never
shuffles, and report filters reach the scan before any join."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cowrie.jobs import loads, reports, staging
from cowrie.jobs.common import dimension, staged
from cowrie.operators import joins
from cowrie.operators.dedup import same_rows
from cowrie.plans import facts as FX
from cowrie.plans.star import StarBuilder


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job", [staging.stage_users, staging.stage_lightning, staging.stage_onchain, staging.stage_p2p, staging.stage_vas]
)
def test_staging_is_one_narrow_stage(spark, sf_small, capsys, job):
    text = plan_text(job(spark, sf_small), capsys)
    assert "Exchange" not in text
    assert "EvalPython" not in text
    assert "ReadSchema" in text


@pytest.mark.parametrize(
    "job",
    [
        reports.p2p_corridor_volume,
        reports.daily_channel_activity,
        reports.user_activity_summary,
        reports.lightning_settlement_rate,
        reports.user_cohort_retention,
    ],
)
def test_reports_have_no_python_evaluation(spark, sf_small, capsys, job):
    assert "EvalPython" not in plan_text(job(spark, sf_small), capsys)


def test_corridor_filter_is_below_the_joins(spark, sf_small, capsys):
    text = plan_text(reports.p2p_corridor_volume(spark, sf_small), capsys)
    tree = text.split("\n\n")[0]
    lines = tree.splitlines()
    scan = max(i for i, line in enumerate(lines) if "Scan parquet" in line and "(1)" in line)
    # The first scan's parent is the status filter, not a join.
    assert "Filter" in lines[scan - 1]
    details = text[text.index("(2) Filter"):]
    assert "status" in details.split("\n\n")[0]


def test_unused_columns_are_pruned_from_the_scan(spark, sf_small, capsys):
    text = plan_text(staging.stage_p2p(spark, sf_small).select("txn_id", "status_norm"), capsys)
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<txn_id:string,status:string>"]


def test_small_batches_leave_stored_rows_in_place(spark, sf_small):
    """Both ways of applying a batch give the same fact, but only a large batch shuffles
    the stored one."""
    spec, store = FX.VAS, loads.new_store(spark, "batches")
    builder = StarBuilder(spark, sf_small, store, as_of="2025-01-01")
    users = dimension(spark, sf_small)
    builder.load_fact(spec, users)
    previous = store.read(spec.table)
    batch = staged(spark, sf_small, spec.source).where("created_at_ts > '2024-06-01'")
    small, large = (builder.merged(spec, previous, batch, users, small=small) for small in (True, False))
    assert small.count() == large.count() > 0
    assert small.exceptAll(large.select(small.columns)).isEmpty()
    stored_first = lambda df: df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
    assert stored_first(small).startswith("Union") and stored_first(large).startswith("RebalancePartitions")


def test_users_with_many_copies_are_joined_after_clustering(spark):
    """Their repeated rows are neither shuffled nor sorted, and are the same as ever."""
    # Made-up transfers, some of them between blank references.
    names = ["", "a", "b", None, "unknown"]
    rows = [(f"t{i}{j}", s, r, 1.0 * i, "NGN", 0.5, "completed", f"2024-0{j + 1}-03", None) for i, s in enumerate(names) for j, r in enumerate(names)]
    columns = "txn_id string, sender_id string, receiver_id string, amount_num double, currency_norm string, fee_num double, status_norm string"
    staged = spark.createDataFrame(rows, f"{columns}, created_at_ts string, completed_at_ts string")
    staged = staged.withColumn("created_at_ts", F.col("created_at_ts").cast("timestamp_ntz"))
    users = [("", None if i % 2 else f"n{i}", "NG", "x") for i in range(60)] + [("a", "n", "GH", "x"), ("a", "m", None, "x"), ("b", None, None, "x")]
    users = spark.createDataFrame(users, "user_id string, username string, country string, account_type string")
    got, want = FX.rows_by_month(staged, users, FX.P2P), FX.with_partition(FX.BUILDERS[FX.P2P.table](staged, users), FX.P2P)
    assert got.columns == want.columns and Counter(got.collect()) == Counter(want.collect())
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Join") < plan.index("Sort") < plan.index("RebalancePartitions")


def test_ledger_of_users_with_many_copies(spark, sf_small, monkeypatch):
    want = Counter(reports.unified_transactions(spark, sf_small).collect())
    monkeypatch.setattr(joins, "MANY_COPIES", 2)
    assert Counter(reports.unified_transactions(spark, sf_small).collect()) == want


def test_comparison_of_tables_counts_repeated_rows(spark):
    a, b, c = (spark.createDataFrame(rows, "k string, v int") for rows in ([("x", 1), ("x", 1), (None, 2)], [(None, 2), ("x", 1), ("x", 1)], [("x", 1), (None, 2), (None, 2)]))
    assert same_rows(a, b) and not same_rows(a, c) and not same_rows(a, a.distinct())
