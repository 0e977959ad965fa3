"""Medians over sliding ranges of days, against Python's own."""

import datetime as dt
import random
import statistics

from cowrie.operators.medians import moving_median

START = dt.date(2024, 2, 25)


def test_matches_statistics_median(spark):
    rng = random.Random(3)
    values = {"close": [1500 + i / 100 for i in range(40)], "wide": [10.0**i for i in range(-9, 12)], "one": [2.0]}
    rows = [(key, START + dt.timedelta(days=rng.choice([0, 1, 2, 5, 30])), rng.choice(some)) for key, some in values.items() for _ in range(151)]
    rows += [("close", START, 1500.0)] * 500
    found = moving_median(spark.createDataFrame(rows, "key string, day date, price double"), "key", "day", "price", 7).collect()
    want = {}
    for key in values:
        for day in (START + dt.timedelta(days=i) for i in range(50)):
            inside = [v for k, d, v in rows if k == key and day - dt.timedelta(days=6) <= d <= day]
            if inside:
                want[key, day] = statistics.median(inside)
    assert len(found) == len(want)
    assert {(r.key, r.day): r.median for r in found} == want


def test_no_rows(spark):
    assert moving_median(spark.createDataFrame([], "key string, day date, price double"), "key", "day", "price", 7).isEmpty()
