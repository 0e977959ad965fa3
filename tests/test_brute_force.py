"""Jobs without reference SQL, checked against brute-force versions computed
with pandas from the same raw tables, or against their accuracy bounds."""

import datetime as dt
import math
from collections import Counter, defaultdict, deque
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from cowrie.jobs import approx, learning, loads, network, quality, reports, users
from cowrie.jobs.common import staged, staged_unique
from cowrie.plans import facts as FX
from cowrie.sources.raw import read_source
from cowrie.sources.schemas import LOADER_COLUMN


def pdf(df):
    return df.toPandas()


def test_transfer_components_match_union_find(spark, sf_mid):
    s = pdf(staged(spark, sf_mid, "raw_p2p_transactions").select("sender_id", "receiver_id", "status_norm"))
    s = s[(s.status_norm == "completed") & s.sender_id.notna() & s.receiver_id.notna()
          & (s.sender_id != "") & (s.receiver_id != "")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(s.sender_id, s.receiver_id):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.user_id: (r.component_id, r.component_size) for r in network.p2p_transfer_components(spark, sf_mid).collect()}
    assert got == expected


def test_referral_depth_matches_bfs(spark, sf_mid):
    u = pdf(staged(spark, sf_mid, "raw_users").select("user_id", "referral_code", "referred_by"))
    code_owners = defaultdict(set)
    for uid, code in zip(u.user_id, u.referral_code):
        if code is not None:
            code_owners[code].add(uid)
    referrers = defaultdict(set)
    for uid, ref in zip(u.user_id, u.referred_by):
        if ref is not None:
            referrers[uid] |= {v for v in code_owners.get(ref, ()) if v != uid}
    ids = set(u.user_id)
    children = defaultdict(set)
    for child, parents in referrers.items():
        for p in parents:
            children[p].add(child)
    depth = {v: 0 for v in ids if not referrers.get(v)}
    queue = deque(depth)
    while queue:
        v = queue.popleft()
        for c in children[v]:
            if c not in depth:
                depth[c] = depth[v] + 1
                queue.append(c)
    expected = {v: depth.get(v) for v in ids if v != ""}
    got = {r.user_id: r.depth for r in network.referral_chain_depth(spark, sf_mid).collect()}
    assert got == expected


def test_approx_distinct_within_bounds(spark, sf_mid):
    s = pdf(staged(spark, sf_mid, "raw_lightning_txn").select("destination", "created_ts"))
    s = s[s.destination.notna() & s.created_ts.notna()]
    s["month"] = s.created_ts.dt.to_period("M").dt.start_time.dt.date
    exact = s.groupby("month").destination.nunique()
    rows = s.groupby("month").size()
    for r in approx.approx_distinct_destinations(spark, sf_mid).collect():
        n = exact[r.month]
        assert abs(r.approx_destinations - n) <= max(0.05 * n, 1 if n < 20 else 0)
        assert r.payments == rows[r.month]


def test_approx_daily_users_within_bounds(spark, sf_mid):
    parts = []
    for name, col, ts in (("raw_lightning_txn", "user_id", "created_ts"), ("raw_onchain_txn", "user_id", "created_at_ts"),
                          ("raw_vas_transactions", "user_id", "created_at_ts"), ("raw_p2p_transactions", "sender_id", "created_at_ts"),
                          ("raw_p2p_transactions", "receiver_id", "created_at_ts")):
        parts.append(pdf(staged(spark, sf_mid, name).select(F.col(col).alias("u"), F.col(ts).alias("t"))))
    a = pd.concat(parts)
    a = a[a.u.notna() & a.t.notna()]
    exact = a.groupby(a.t.dt.date).u.nunique()
    for r in approx.approx_daily_active_users(spark, sf_mid).collect():
        n = exact[r.day]
        assert abs(r.approx_users - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_rank_error(spark, sf_mid):
    out = approx.approx_amount_quantiles(spark, sf_mid).collect()
    s = pdf(staged(spark, sf_mid, "raw_p2p_transactions").select("status_norm", "currency_norm", "amount_num"))
    s = s[(s.status_norm == "completed") & s.amount_num.notna()]
    for r in [r for r in out if r.channel == "p2p"]:
        same = s.currency_norm.isna() if r.currency is None else (s.currency_norm == r.currency)
        values = sorted(float(v) for v in s[same].amount_num)
        assert r.n == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(values))
            lo = sum(1 for v in values if v < est) + 1
            hi = sum(1 for v in values if v <= est)
            assert lo - 0.01 * len(values) <= target <= hi + 0.01 * len(values)


def test_all_frequent_values_are_found(spark):
    # 30 values with 2 % of the rows each, one just below 1 %, and rare ones.
    rows = spark.range(10_000).selectExpr("CASE WHEN id < 6000 THEN id % 30 WHEN id < 6099 THEN 100 ELSE id END AS node")
    got = {r.node: r.n for r in approx.frequent_values(rows, "node", 0.01).collect()}
    assert got == {node: 200 for node in range(30)}
    assert approx.frequent_values(rows.limit(0), "node", 0.01).count() == 0


def test_top_destinations_are_settled_payments(spark, sf_mid):
    s = pdf(staged(spark, sf_mid, "raw_lightning_txn").select("destination", "status_norm"))
    counts = s[(s.status_norm == "settled") & s.destination.notna()].destination.value_counts()
    share = counts.iloc[4] / counts.sum()
    got = {r.destination: r.est_payments for r in approx.approx_top_destinations(spark, sf_mid, min_share=float(share)).collect()}
    assert got == {d: n for d, n in counts.items() if n >= share * counts.sum()}


def _auc(labels, scores):
    pairs = sorted(zip(scores, labels))
    ranks, i = {}, 0
    while i < len(pairs):
        j = i
        while j < len(pairs) and pairs[j][0] == pairs[i][0]:
            j += 1
        for k in range(i, j):
            ranks[k] = (i + j + 1) / 2
        i = j
    pos = sum(1 for _, y in pairs if y == 1)
    neg = len(pairs) - pos
    rank_sum = sum(ranks[k] for k, (_, y) in enumerate(pairs) if y == 1)
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_failure_classifier_beats_provider_rate(spark, sf_mid):
    scored = pdf(learning.vas_failure_classifier(spark, sf_mid))
    s = pdf(staged_unique(spark, sf_mid, "raw_vas_transactions", ("vas_id", "provider_norm", "status_norm", "created_at_ts")))
    s = s[s.status_norm.isin(["success", "failed"]) & s.created_at_ts.notna()]
    s["label"] = (s.status_norm == "failed").astype(int)
    train = s[s.created_at_ts < pd.Timestamp("2024-07-01")]
    test = s[s.created_at_ts >= pd.Timestamp("2024-07-01")]
    rate = train.groupby(train.provider_norm.fillna("~")).label.mean()
    base = test.provider_norm.fillna("~").map(rate).fillna(train.label.mean())
    assert len(scored) == len(test)
    assert scored.p_failure.between(0, 1).all()
    assert _auc(list(scored.label), list(scored.p_failure)) >= _auc(list(test.label), list(base)) - 0.01


def test_latest_user_and_history(spark, sf_mid):
    s = pdf(staged(spark, sf_mid, "raw_users", extra=(LOADER_COLUMN,)))
    latest = pdf(users.dedup_latest_user(spark, sf_mid)).set_index("user_id")
    assert sorted(latest.index) == sorted(s.user_id.unique())
    floor = pd.Timestamp("1900-01-01")
    for uid, group in s.groupby("user_id"):
        updated = group.updated_at_ts.fillna(floor)
        best = group[updated == updated.max()]
        best = best[best[LOADER_COLUMN] == best[LOADER_COLUMN].max()]
        row = latest.loc[uid]
        assert (pd.isna(row.updated_at) and best.updated_at_ts.isna().all()) or row.updated_at == best.updated_at_ts.iloc[0]
        assert any((pd.isna(row.username) and pd.isna(u)) or row.username == u for u in best.username)
    history = pdf(users.user_history_scd2(spark, sf_mid))
    assert history.groupby("user_id").is_current.sum().eq(1).all()
    assert (history.valid_to.isna() == history.is_current).all()
    assert not history.duplicated(["user_id", "valid_from"]).any()


def test_pending_ages(spark):
    at = lambda day, hour=0: dt.datetime(2024, 12, day, hour)
    rows = [
        ("a", "pending", at(31), at(31), 5, "NGN"),  # exactly one day
        ("b", "pending", at(31, 1), at(31), 7, "NGN"),
        ("c", "pending", at(31, 1), at(31), 9, "NGN"), ("c", "completed", at(1), at(31), 9, "NGN"),
        ("d", "pending", at(31, 1), at(31), 11, "NGN"), ("d", None, at(1), at(1), 11, "NGN"),
        ("e", "pending", at(20), at(25), 13, "USD"), ("e", "pending", at(20), at(26), 17, "NGN"), ("e", "pending", at(10), at(30), 19, "NGN"),
        ("f", "pending", None, at(31), 23, "NGN"), (None, "pending", at(20), at(20), 29, "NGN"),
        ("g", "pending", dt.datetime(2025, 1, 1), at(31), 31, "NGN"), ("g", "pending", at(2), at(2), None, "NGN"), ("h", "pending", at(1), at(2), 37, "USD"),
    ]
    rows = [(*row[:4], None if row[4] is None else Decimal(row[4]), row[5]) for row in rows]
    rows = spark.createDataFrame(rows, "txn_id string, status_norm string, created_at_ts timestamp_ntz, ingested_at timestamp_ntz, amount_num decimal(38,18), currency_norm string")
    got = {r.bucket: (r.transfers, r.ngn_amount) for r in reports.pending_ages(rows, "2025-01-01 00:00:00").collect()}
    assert got == {"<1d": (1, 7), "1-7d": (1, 5), "7-30d": (1, 17), "30d+": (2, None)}


def test_quarantine_only_lists_failed_conversions(spark, sf_small):
    q = pdf(quality.quarantine_bad_values(spark, sf_small))
    assert set(q.columns) == {"source_table", "row_key", "source_column", "raw_value"}
    assert q.raw_value.notna().all()
    assert not ((q.source_table == "raw_p2p_transactions") & q.raw_value.str.contains("T", na=False)
                & q.source_column.isin(["created_at", "completed_at"])).any()


def test_missed_rows_match_a_plain_load(spark, data_root, odd_dir):
    cut, reasons = pd.Timestamp("2024-07-01"), set()
    for location in (str(data_root / "sf0.1"), odd_dir):
        missed = pdf(loads.missed_rows_report(spark, location))
        for spec in FX.FACTS:
            fact = FX.BUILDERS[spec.table](staged(spark, location, spec.source, extra=(LOADER_COLUMN,)), loads.build_dim_user(spark, location).limit(0), carry=(LOADER_COLUMN,))
            names = fact.columns
            key, cursor, landed = (names.index(c) for c in (spec.key, spec.cursor, LOADER_COLUMN))
            rows = [tuple(r) for r in fact.collect()]
            before = [r for r in rows if r[landed] < cut]
            mark = max(r[cursor] for r in before if r[cursor])
            batch = [r for r in rows if r[cursor] and r[cursor] > mark]
            replaced = {r[key] for r in batch} - {None}
            stored = {r[:landed] for r in [*batch, *(r for r in before if r[key] not in replaced)]}
            loaded = {r[key] for r in before} - {None}
            want = Counter()
            for r in rows:
                if r[:landed] not in stored:
                    late = "null_cursor" if r[cursor] is None else "superseded" if r[key] in loaded else "late"
                    want[str(r[key]), "replaced" if r[landed] < cut else late] += 1
            mine = missed[missed.fact_name == spec.table]
            assert Counter((str(k), reason) for k, reason in zip(mine.row_key, mine.reason)) == want
            reasons |= {reason for _, reason in want}
    assert reasons == {"replaced", "null_cursor", "superseded", "late"}


def test_unmapped_flags_show_their_raw_text(spark, sf_mid):
    raw = pdf(read_source(spark, sf_mid, "raw_lightning_txn").select("is_keysend")).is_keysend.dropna().str.strip(" ").str.lower()
    want = raw[~raw.isin(["true", "1", "yes", "false", "0", "no"])].value_counts().to_dict()
    rows = quality.unmapped_categories_audit(spark, sf_mid).where("column_name = 'is_keysend'").collect()
    assert {r.normalized_value: r.n_rows for r in rows} == want and len(want) > 1


def test_user_history_matches_pandas(spark, sf_mid):
    from cowrie.plans.dimension import TRACKED_COLUMNS
    s = pdf(staged(spark, sf_mid, "raw_users", extra=(LOADER_COLUMN,)))
    s = s[s.updated_at_ts.notna()].rename(columns={src: out for out, src in TRACKED_COLUMNS.items()})
    tracked = list(TRACKED_COLUMNS)
    expected = []
    for uid, group in s.groupby("user_id"):
        per_time = []
        for t, g in group.groupby("updated_at_ts"):
            last = g[g[LOADER_COLUMN] == g[LOADER_COLUMN].max()]
            values = sorted({tuple(None if pd.isna(v) else v for v in row) for row in last[tracked].itertuples(index=False)}, key=repr)
            per_time.append((t, values))
        versions = []
        for t, values in per_time:
            if len(values) == 1 and versions and versions[-1][1] == values[0]:
                continue
            versions.append((t, values[0] if len(values) == 1 else None, values))
        for i, (t, _, values) in enumerate(versions):
            valid_to = versions[i + 1][0] if i + 1 < len(versions) else None
            expected.append((uid, t, valid_to, values))
    got = pdf(users.user_history_scd2(spark, sf_mid))
    rows = {(r.user_id, r.valid_from): (r.valid_to, tuple(None if pd.isna(getattr(r, c)) else getattr(r, c) for c in tracked)) for r in got.itertuples()}
    assert len(rows) == len(expected)
    for uid, t, valid_to, values in expected:
        got_to, got_values = rows[(uid, t)]
        assert (pd.isna(got_to) and valid_to is None) or got_to == valid_to
        assert got_values in values


def test_identities_match_union_find(spark, sf_mid, odd_dir):
    for location in (sf_mid, odd_dir):
        accounts = pdf(staged(spark, location, "raw_users").select("user_id", "email", "phone_clean", "wallet_address"))
        accounts = accounts[accounts.user_id != ""]
        group = {u: u for u in accounts.user_id}

        def find(u):
            while group[u] != u:
                u = group[u]
            return u

        holders = {}
        for u, email, phone, wallet in accounts.itertuples(index=False):
            digits = "".join(c for c in phone or "" if c in "0123456789")
            values = [("e", (email or "").lower())] * ("@" in (email or "")) + [("p", digits[-10:])] * (len(digits) >= 10) + [("w", wallet)] * bool(wallet)
            for value in values:
                a, b = sorted((find(u), find(holders.setdefault(value, u))))
                group[b] = a
        roots = {u: find(u) for u in group}
        sizes = Counter(roots.values())
        got = {r.user_id: (r.identity_id, r.accounts) for r in network.resolve_user_identities(spark, location).collect()}
        assert got == {u: (root, sizes[root]) for u, root in roots.items()}


def test_accounts_that_share_one_phone(spark):
    users = spark.range(3000).selectExpr("concat('U', id) AS user_id", "CAST(NULL AS STRING) AS email", "IF(id % 2 = 0, '+2348031234567', '08031234567') AS phone_clean", "'' AS wallet_address")
    values = network.contact_values(users)
    assert values.count() == 3000 and values.select("value").distinct().count() == 1
