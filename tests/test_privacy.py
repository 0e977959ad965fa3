"""Published tables hold no personal data and join like the originals, and closed
accounts leave no trace."""

from collections import Counter

from cowrie.jobs import privacy
from cowrie.jobs.loads import builder, new_store
from cowrie.plans import facts as FX
from cowrie.plans.star import DIMENSION_TABLE
from cowrie.sources.raw import read_source
from cowrie.sources.schemas import RAW_COLUMNS
from cowrie.sources.tables import new_run_dir

#: Raw columns with values that point to a person or a public record.
PERSONAL = {
    "raw_users": ("user_id", "username", "email_address", "phone", "wallet_address", "referral_code", "notes"),
    "raw_lightning_txn": ("user_id", "payment_hash", "payment_request", "destination", "preimage", "memo", "route_hints"),
    "raw_onchain_txn": ("user_id", "txn_hash", "from_address", "to_address", "notes"),
    "raw_p2p_transactions": ("sender_id", "receiver_id", "reference_number", "description"),
    "raw_vas_transactions": ("user_id", "recipient_number", "external_reference", "error_message", "api_response"),
}


def test_published_star(spark, sf_small):
    star, target = new_store(spark, "star"), new_store(spark, "published")
    builder(spark, sf_small, star).run()
    privacy.publish_star(star, target, "a secret made up for the test")
    assert set(PERSONAL) == set(RAW_COLUMNS)
    personal = {
        value.strip() for table, columns in PERSONAL.items() for row in read_source(spark, sf_small, table).select(*columns).collect()
        for value in row if value and len(value.strip()) > 5
    }
    for name in privacy.PUBLISHED_COLUMNS:
        table = target.read(name)
        assert table.count() == star.read(name).count()
        assert not {value for row in table.collect() for value in row if isinstance(value, str)} & personal
    dim, published = star.read(DIMENSION_TABLE), target.read(DIMENSION_TABLE)
    for spec in FX.FACTS:
        for column, key in privacy.USER_KEYS.items():
            fact = star.read(spec.table)
            if column in fact.columns:
                matches = fact.select(column).join(dim, fact[column] == dim.user_id).count()
                shared = target.read(spec.table).select(key)
                assert shared.join(published, shared[key] == published.user_key).count() == matches
                assert shared.where(f"{key} IS NULL").count() == fact.where(f"{column} IS NULL").count()


def test_pseudonyms_depend_on_the_secret(spark):
    rows = spark.createDataFrame([("",), (None,), ("U1",)], "user_id string")
    first, second = ([r[0] for r in rows.select(privacy.pseudonym("user_id", s)).collect()] for s in ("one", "two"))
    assert first[1] is None and len({*first, *second}) == 5


def test_erased_accounts_leave_no_trace(spark, sf_mid):
    target = new_run_dir(spark, "erasure-test")
    report = {r.table_name: r for r in privacy.erase_closed_accounts(spark, sf_mid, target).collect()}
    closed = {r.account for r in privacy.closed_accounts(read_source(spark, sf_mid, "raw_users")).collect()}
    names = lambda value: value is not None and value.strip(" ").upper() in closed
    assert closed and report["raw_users"].rows_deleted > 0
    for table, (references, personal) in privacy.ERASED_COLUMNS.items():
        want, changed = Counter(), 0
        for row in read_source(spark, sf_mid, table).collect():
            values = row.asDict()
            if any(names(values[c]) for c in references):
                changed += 1
                values |= {c: None for c in personal} | {c: None for c in references if names(values[c])}
            want[tuple(values.values())] += 1
        assert Counter(map(tuple, read_source(spark, target, table).collect())) == want
        assert (report[table].rows_deleted, report[table].rows_changed, report[table].row_count) == (0, changed, want.total())
    left = [tuple(r) for r in read_source(spark, target, "raw_users").collect()]
    assert Counter(left) == Counter(tuple(r) for r in read_source(spark, sf_mid, "raw_users").collect() if not names(r.user_id))
    again = privacy.erase_closed_accounts(spark, target)
    assert again.where("rows_deleted + rows_changed > 0").isEmpty()
