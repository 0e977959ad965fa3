"""Users as they were at the time of a transaction, against a plain search."""

import datetime as dt
import random

from pyspark.sql import functions as F
from cowrie.jobs.common import staged
from cowrie.operators.joins import as_of_join

START = dt.datetime(2024, 1, 1)
HISTORY = "user_id string, name string, valid_from timestamp_ntz"


def test_versions_match_a_plain_search(spark):
    rng = random.Random(1)
    moment = lambda: START + dt.timedelta(hours=rng.randrange(24 * 20))
    # The blank id has far more versions than others, several a day.
    versions = {user: sorted({moment() for _ in range(n)}) for user, n in {"a": 1, "b": 4, "A": 2, "": 200}.items()}
    history = [(user, None if i % 7 == 3 else f"{user}{i}", at) for user, times in versions.items() for i, at in enumerate(times)]
    facts = [(i, rng.choice(["a", "b", "A", "", "unknown", None]), moment() if rng.random() < 0.9 else None) for i in range(600)]
    facts += [(1000 + i, user, at) for i, (user, _, at) in enumerate(history)]  # right at a version's start
    facts += facts[:20]
    rows = spark.createDataFrame(facts, "name_key long, user_id string, at timestamp_ntz")
    got = as_of_join(rows, spark.createDataFrame(history, HISTORY), "user_id", "at", ["name"])
    names = {(user, at): name for user, name, at in history}

    def expected(user, at):
        times = versions.get(user)
        if at is None or not times:
            return None, None
        valid = max((t for t in times if t <= at), default=times[0])
        return names[user, valid], valid

    want = [(n, user, at, *expected(user, at)) for n, user, at in facts]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_busy_users_are_not_gathered(spark):
    """The transactions themselves are only joined, never grouped by user."""
    facts = spark.range(100).select(F.lit("a").alias("user_id"), F.lit(START).cast("timestamp_ntz").alias("at"))
    plan = as_of_join(facts, spark.createDataFrame([], HISTORY), "user_id", "at", ["name"])
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in text and text.count("LeftOuter") == 2
