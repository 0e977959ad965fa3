"""Money that is passed on, against a loop over all pairs, and the spread of risk,
against the solution of its equations."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cowrie.jobs import risk

TRANSFERS = "sender_id string, receiver_id string, amount_num decimal(38,18), created_at_ts timestamp_ntz"
START = dt.datetime(2024, 3, 1)


def test_money_passed_on_matches_a_plain_loop(spark):
    rng = random.Random(2)
    transfers = []
    for _ in range(600):
        sender, receiver = rng.sample("abcdefg", 2)
        transfers.append((sender, receiver, Decimal(rng.choice([1, 5, 9, 10, 100])), START + dt.timedelta(minutes=30 * rng.randrange(1500))))
    day = dt.timedelta(days=1)
    transfers += [
        ("x", "m", Decimal(10), START), ("m", "x", Decimal(9), START + 3 * day),  # at exactly 72 hours
        ("x", "n", Decimal(10), START), ("n", "x", Decimal(9), START + 3 * day + dt.timedelta(minutes=1)),
        ("x", "o", Decimal(10), START), ("o", "x", Decimal(10), START),  # in the same minute
        ("x", "p", Decimal("0.1"), START), ("p", "x", Decimal("0.09"), START + day),
    ]
    want = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for _, user, amount, at in transfers:
        after = sum((a for s, _, a, t in transfers if s == user and at < t <= at + 3 * day), Decimal(0))
        passed = after >= amount * Decimal("0.9")
        for i, value in enumerate((1, amount, int(passed), amount * passed)):
            want[user][i] += value
    got = risk.passed_on(spark.createDataFrame(transfers, TRANSFERS)).collect()
    assert {r.user_id: list(r)[1:] for r in got} == want
    assert [want[u][2] for u in "mnop"] == [1, 0, 0, 1]


def test_risks_solve_their_equations(spark):
    rng = random.Random(3)
    # A hub, circles, a long chain that ends far from the flagged users, and strangers.
    pairs = {(rng.randrange(40), rng.randrange(40)) for _ in range(120)} | {(0, i) for i in range(1, 40)}
    pairs |= {(i, i + 1) for i in range(39, 55)} | {(70, 71), (71, 70)}
    amounts = [(f"u{a}", f"u{b}", Decimal(rng.choice([1, 50, 100_000]))) for a, b in sorted(pairs) if a != b]
    flagged = {3, 7}
    equations, constants = np.eye(80), np.zeros(80)
    for user in range(80):
        received = [(int(a[1:]), float(n)) for a, b, n in amounts if b == f"u{user}"]
        constants[user] = user in flagged
        for sender, n in received if user not in flagged else ():
            equations[user, sender] -= n / sum(n for _, n in received) / 2
    want = np.linalg.solve(equations, constants)
    rows = spark.createDataFrame(amounts, "sender_id string, receiver_id string, amount decimal(38,18)")
    got = risk.spread_risk(rows, spark.createDataFrame([(f"u{i}",) for i in flagged], "user_id string")).collect()
    found = {int(r.user_id[1:]): r.risk for r in got}
    assert set(found) == set(np.flatnonzero(want > 0)) and min(found.values()) < 1e-4
    assert all(value == pytest.approx(want[user], rel=1e-4) for user, value in found.items())


def test_rounds_send_no_risks_through_the_driver(spark, monkeypatch):
    plans, saved = [], risk.saved

    def noted(df, label):
        if label == "risks":
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, label)

    monkeypatch.setattr(risk, "saved", noted)
    rows = spark.createDataFrame([("a", "b", Decimal(1))], "sender_id string, receiver_id string, amount decimal(38,18)")
    assert risk.spread_risk(rows, spark.createDataFrame([("a",)], "user_id string")).count() == 2
    assert plans and all("ShuffledHashJoin" in plan and "Broadcast" not in plan for plan in plans)


def test_no_suspended_users(spark):
    rows = spark.createDataFrame([("a", "b", Decimal(1))], "sender_id string, receiver_id string, amount decimal(38,18)")
    assert risk.spread_risk(rows, spark.createDataFrame([], "user_id string")).count() == 0


def test_every_party_has_a_risk(spark, sf_mid):
    rows = risk.p2p_risk_spread(spark, sf_mid).collect()
    transfers = risk.naira_transfers(spark, sf_mid).collect()
    assert sorted(r.user_id for r in rows) == sorted({u for t in transfers for u in (t.sender_id, t.receiver_id)})
    assert all((r.risk == 1) == r.flagged and 0 <= r.risk <= 1 for r in rows) and any(0 < r.risk < 1 for r in rows)
    assert sum(r.received_ngn for r in rows) == sum(t.amount_num for t in transfers)
