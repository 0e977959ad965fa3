"""Provider outages from made-up purchases, batch by batch, against a plain loop."""

import datetime as dt
import itertools
import random

from cowrie.sources.schemas import RAW_COLUMNS, raw_schema
from cowrie.streaming.outages import apply_batch, decided_purchases, outages, read_outages

START = dt.datetime(2024, 3, 1)
COLUMNS = RAW_COLUMNS["raw_vas_transactions"]


def purchase(number, provider, status, created, landed):
    values = {"vas_id": f"v{number}", "provider": provider, "status": status, "created_at": created and created.strftime("%Y-%m-%d %H:%M:%S")}
    return (*(values.get(c) for c in COLUMNS), landed)


def made_purchases(n, seed=5):
    """Purchases in order of landing, with long outages, ties, repeats, and rows that are
    late, undecided or without a time or provider."""
    rng, rows, landed = random.Random(seed), [], START
    for i in range(n):
        landed += dt.timedelta(minutes=rng.choice([0, 0, 1, 7, 20]))
        provider = rng.choice(["MTN", "MTN", "GLO", "DSTV", None, ""])
        created = landed + dt.timedelta(minutes=rng.choice([0, -1, -5, -60, -119, -120, -121, 30, 120, -5000]))
        down = provider == "GLO" or (i // 40) % 2
        status = rng.choices(["failed", "success", "pending"], [30, 1, 1] if down else [3, 5, 1])[0]
        rows.append(purchase(i, provider, status, None if i % 50 == 9 else created, landed))
        rows += rows[-1:] * (i % 11 == 0)
    return rows


def plain_outages(purchases):
    found = []
    for provider, group in itertools.groupby(sorted(purchases), key=lambda p: p[0]):
        run = []
        for at, same in itertools.groupby(group, key=lambda p: p[1]):
            failed = [f for _, _, f in same]
            if all(failed):
                run += [at] * len(failed)
                continue
            if len(run) >= 5:
                found.append((provider, run[0], run[-1], len(run), at))
            run = []
        if len(run) >= 5:
            found.append((provider, run[0], run[-1], len(run), None))
    return sorted(found, key=str)


def result(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def frame(spark, rows):
    return spark.createDataFrame(rows, raw_schema("raw_vas_transactions"))


def plain_input(spark, rows):
    return [(r.provider, r.first_at, r.failures) for r in decided_purchases(frame(spark, list(dict.fromkeys(rows)))).collect()]


def test_batches_equal_the_whole_table(spark, tmp_path):
    rows = made_purchases(600)
    want = plain_outages(plain_input(spark, rows))
    assert len(want) > 8 and any(w[-1] is None for w in want)
    assert result(outages(frame(spark, rows))) == want
    root, size = str(tmp_path / "outages"), 130
    for batch_id, start in enumerate(range(0, len(rows), size)):
        batch = frame(spark, rows[start : start + size])
        apply_batch(root, batch, batch_id)
        apply_batch(root, batch, batch_id)  # a replay changes nothing
        assert result(read_outages(spark, root)) == plain_outages(plain_input(spark, rows[: start + size]))


def test_state_is_dropped(spark, tmp_path):
    """A long outage is reported while it lasts and kept as one row."""
    root = str(tmp_path / "outages")
    for batch_id in range(3):
        times = [START + dt.timedelta(hours=10 * batch_id, minutes=6 * i) for i in range(100)]
        apply_batch(root, frame(spark, [purchase(i, "MTN", "failed", at, at) for i, at in enumerate(times)]), batch_id)
        (outage,) = read_outages(spark, root).collect()
        assert (outage.started_at, outage.failures, outage.recovered_at) == (START, 100 * (batch_id + 1), None)
        assert spark.read.parquet(f"{root}/v{batch_id + 1:06d}-batch/part=pending").count() == 22


def test_no_purchases(spark, tmp_path):
    root = str(tmp_path / "outages")
    apply_batch(root, frame(spark, []), 0)
    assert read_outages(spark, root).isEmpty()
    apply_batch(root, frame(spark, made_purchases(60)), 1)
    assert result(read_outages(spark, root)) == result(outages(frame(spark, made_purchases(60))))
