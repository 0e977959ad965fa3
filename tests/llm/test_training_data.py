"""Training-data operators against brute force, exact round trips and held-out
accuracy, on small rows and on odd ones.  All texts and credentials are made up."""

import hashlib
import os
import random
import re
import tracemalloc

import duckdb
import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from cowrie.llm import embeddings, language, mixing, neighbours, sampling, secret_scan, simhash, tokenizer, toxicity, urls
from cowrie.llm.tables import read_table

DOCS = "doc_id long, text string, lang string, source string, fp string, key string"


def documents(spark, texts):
    """Documents 1, 2, ... with two extra columns whose names the operators use."""
    return spark.createDataFrame([(i, t, "en", "web", "x", "y") for i, t in enumerate(texts, 1)], DOCS)


def prose(rng, words):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6))) for _ in range(words))


def union_find(size, pairs):
    group = list(range(size))
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    return group


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    texts = [prose(rng, 60) for _ in range(30)]
    texts += [t + " extra" for t in texts[:10]] + texts[:5] + [None, "", "  ", "One two", "one TWO"]
    got = simhash.near_duplicates(documents(spark, texts)).collect()
    codes = [simhash.fingerprint(t) % (1 << 64) for t in texts]
    pairs = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    group = union_find(len(codes), pairs)
    assert {r.doc_id: r.component_id for r in got} == {i + 1: g + 1 for i, g in enumerate(group)}
    assert {r.doc_id: r.fingerprint for r in got} == {i + 1: f"{c:016x}" for i, c in enumerate(codes)}
    assert simhash.one_per_group(documents(spark, texts)).count() == len(set(group))


def test_simhash_tiles_and_repeated_ids(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    codes = list({centre ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(80)})
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in codes], "fp long"), 3, tree_size=16)
    place = {c: i for i, c in enumerate(codes)}
    got = union_find(len(codes), [(place[r.src], place[r.dst]) for r in links.collect()])
    near = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= 3]
    assert got == union_find(len(codes), near)
    rows = spark.createDataFrame([(2, "a b c d"), (1, "a b c d"), (2, "q r s t"), (None, "a b c d"), (3, "q r s t")], "doc_id long, text string")
    assert {r.component_id for r in simhash.near_duplicates(rows).collect()} == {1}
    assert sorted(str(r.doc_id) for r in simhash.one_per_group(rows).collect()) == ["1", "None"]


def test_rows_without_id_are_not_numbered(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "c")], "doc_id long, text string")
    first = simhash.first_of_each_id(rows)
    assert sorted(str(r.doc_id) for r in first.collect()) == ["1", "None", "None"]
    window = first._jdf.queryExecution().optimizedPlan().toString().partition("Window")[2]
    assert "isnotnull(doc_id" in window


def test_secrets_match_a_plain_search(spark):
    rng = random.Random(3)
    parts = ["token=", "Secret : '", "api_key:", "apikey = \"", "password", "AKIA", "ABCD1234EFGH5678", "0123456789abcdef" * 2,
             "short", "é", " ", "\n", "=", ":", "longer_value.1", "-----BEGIN RSA PRIVATE KEY-----"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(150)]
    texts += [None, "", "token: secret: abcdefghijk"]
    got = {r.doc_id: r for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    rules = [(secret_scan.BASE_RULES[0].pattern, 2, 8, "assign"), (r"AKIA[A-Z0-9]+", 0, 16, "access"), (r"[0-9a-f]+", 0, 32, "hex")]
    for i, text in enumerate(texts, 1):
        want = sorted(
            (m.start(), order, kind, m.end())
            for order, (pattern, group, least, kind) in enumerate(rules)
            for m in re.finditer(pattern, text or "", re.A)
            if len(m[group]) >= least
        )
        assert [(s.start, s.rule, s.kind, s.end) for s in got[i].spans if s.rule < 3] == want, text
    assert secret_scan.trigram_query(r"[0-9a-f]{32,}") is None
    assert secret_scan.trigram_query(r"(?i)api_?key") == [["_ke", "api", "i_k", "key", "pi_"], ["api", "ike", "key", "pik"]]


def test_tokens_equal_tiktoken(spark):
    path = tokenizer.default_ranks()
    reference = tiktoken.Encoding("own", pat_str=tokenizer.SPLIT_PATTERN, mergeable_ranks=tokenizer.read_ranks(path), special_tokens={})
    rng = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "é", "中", "😀", "1234", "'s", "====", "xyzzy", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(200)] + [None, "", "ab" * 20_000]
    rows = tokenizer.encode_documents(documents(spark, texts), path)
    rows = rows.withColumn("bytes", tokenizer.decoder(path)("token_ids")).collect()
    for r in rows:
        text = texts[r.doc_id - 1] or ""
        assert r.token_ids == reference.encode_ordinary(text) and bytes(r.bytes) == text.encode()


def test_token_digests(spark, sf_small):
    path = tokenizer.default_ranks()
    rows = tokenizer.token_digests(spark, sf_small, path).join(read_table(spark, sf_small, "documents"), "doc_id").collect()
    assert all(r.decoded_sha256 == hashlib.sha256(r.text.encode()).hexdigest() for r in rows) and len(rows) == 200


def test_language_of_held_out_documents(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents").select("doc_id", "lang")
    rows = language.document_languages(spark, sf_mid).join(docs, "doc_id").where("held_out").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97


def test_language_of_odd_texts(spark):
    trees = language.ContextTrees({"en": ["the cat and the dog " * 20], "de": ["der hund und die katze " * 20]})
    assert np.allclose(np.exp2(-trees.bits.reshape(-1, 256, 2)[1:].astype(float)).sum(1), 1, atol=1e-4)
    rows = language.identify(documents(spark, [None, "", "123 ½ !", "und der hund", "the dog", "dog " * 400_000]), trees)
    assert [r.lang_pred for r in rows.orderBy("doc_id").collect()] == ["und", "und", "und", "de", "en", "en"]
    assert language.ContextTrees({}).identify("text")[0] == "und"


def test_learning_languages_takes_little_more_memory_than_the_trees():
    rng = np.random.default_rng(11)
    # Made-up texts, in which nearly every context of three letters is frequent.
    texts = {lang: ["".join(map(chr, rng.integers(97, 117, 300_000)))] for lang in ("de", "en", "fr", "it")}
    tracemalloc.start()
    trees = language.ContextTrees(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * (trees.bits.nbytes + trees.child.nbytes)


def test_training_sample_of_each_class(spark):
    """Short texts first, and whole long ones where a class has no others."""
    long = "a b " * 6000
    rows = [(i, "short" if i % 10 else long, "many") for i in range(3000)] + [(None, "x", "few"), (7, "", "few"), (8, None, "few"), (9, "x", None)]
    rows += [(i, long, "long") for i in range(50)]
    sample = sampling.per_class(spark.createDataFrame(rows, "doc_id long, text string, lang string"), "lang", 40).toPandas()
    assert sample.groupby("lang").size().to_dict() == {"many": 40, "few": 2, "long": 34}  # 34 texts reach 40 times 20,000 characters
    assert set(sample.loc[sample["lang"] == "many", "text"]) == {"short"} and set(sample.loc[sample["lang"] == "long", "text"]) == {long}


def test_toxicity_of_held_out_documents(spark, data_root):
    location = str(data_root / "sf0.1")
    rows = toxicity.document_toxicity(spark, location).join(read_table(spark, location, "labels"), "doc_id").where("held_out")
    rows = rows.select("score", "toxic").toPandas()
    places = rows["score"].rank()
    toxic = rows["toxic"] == 1
    area = (places[toxic].mean() - (toxic.sum() + 1) / 2) / (~toxic).sum()
    assert area > 0.9 and (rows["score"][~toxic] >= 0.5).mean() < 0.05


def test_toxicity_without_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    docs = documents(spark, [None, "", "text"])
    assert [r.predicted for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()] == [0, 0, 0]


def vectors(spark, rows):
    return spark.createDataFrame([(i, r if r is None else [None if x is None else float(x) for x in r], 0) for i, r in rows],
                                 "vec_id long, embedding array<float>, id int")


def odd_vectors(rng):
    base = rng.normal(size=(300, 16))
    close = base[:60] + rng.normal(size=(60, 16)) * 0.08
    rows = list(enumerate([*base, *close, *base[:10], base[0], base[0] * 2], 1))
    return rows + [(900, None), (901, [0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0, 2.0]), (None, base[0])]


def test_embedding_links_match_all_pairs(spark):
    rows = odd_vectors(np.random.default_rng(5))
    got = {r.vec_id: r for r in embeddings.near_duplicates(vectors(spark, rows)).collect()}
    assert len(got) == len(rows)
    known = [np.asarray(v, np.float32).astype(float) for i, v in rows if i and i < 900]
    units = np.array([v / np.linalg.norm(v) for v in known])
    linked = (units @ units.T >= 0.9) & ~np.eye(len(units), dtype=bool)
    found = sum(got[i + 1].n_links for i in range(len(units)))
    assert 0.97 * linked.sum() <= found <= linked.sum()
    assert all(got[i + 1].n_links <= linked[i].sum() for i in range(len(units)))
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904, None))


def test_nearest_vectors_match_brute_force(spark):
    rows = [r for r in odd_vectors(np.random.default_rng(6)) if r[0]]
    got = neighbours.nearest(vectors(spark, rows), F.col("vec_id") % 10 == 0, 5).toPandas()
    known = np.array([np.asarray(v, np.float32).astype(float) for i, v in rows if i < 900])
    units = known / np.linalg.norm(known, axis=1, keepdims=True)
    hits = total = 0
    for i in range(9, len(units), 10):
        cosine = units @ units[i]
        cosine[i] = -2
        best = np.argsort(-cosine, kind="stable")[:5] + 1
        mine = got[got.query_id == i + 1].sort_values("rank")
        assert len(mine) == 5 and np.allclose(mine.score, cosine[mine.vec_id - 1])
        hits, total = hits + len(set(best) & set(mine.vec_id)), total + 5
    assert hits >= 0.9 * total


def test_own_code_is_no_neighbour():
    index = neighbours.BinaryIndex(np.eye(8), 5)
    index.radius = 1
    codes = np.array([[0], [1], [2], [4], [8], [127], [255]], dtype=np.uint8)
    assert sorted(index.retrieve(codes, codes[0])) == [0, 1, 2, 3, 4, 5]


def edits(a, b):
    return duckdb.execute("SELECT levenshtein(?, ?)", [a, b]).fetchone()[0]


def test_raked_weights_meet_their_targets(spark):
    cells = [(s, l, t, 100 * (i + 1)) for i, (s, l, t) in enumerate((s, l, t) for s in "ab" for l in "xy" for t in "pq")]
    cells = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    targets = {d: mixing.target_shares(cells, d, 0.0) for d in mixing.DIMENSIONS}
    weights = mixing.rake(cells, targets).toPandas()
    for dimension in mixing.DIMENSIONS:
        assert np.allclose(weights.groupby(dimension)["weight"].sum(), 0.5, atol=0.002)


def test_mixing_of_odd_rows(spark):
    docs = documents(spark, ["some words here"] * 20 + [None, ""]).withColumn("source", F.when(F.col("doc_id") > 5, "big"))
    plan = mixing.sampling_plan(docs).collect()
    assert len(plan) == 22 and all(0 <= r.probability <= 1 for r in plan)
    assert mixing.sample(docs).columns == docs.columns


def test_url_rules_and_aliases(spark):
    pages = [
        (1, "http://A.Example.com/en/x"), (2, "http://www.example.com/en/x"), (3, "https://site.com/"), (4, "http://x.net/es/1"),
        (5, "http://mirror.org/1?utm_source=f#top"), (6, "http://other.org/2"), (7, "http://shop.org/3"), (8, None), (9, "no address"),
        (10, "http://badnet/es/1"), (11, "http://mirror.org/1/"),
    ]
    pages = spark.createDataFrame([(*p, "html") for p in pages], "page_id long, url string, host string")
    made = [("http://mirror.org/1", "http://x.net/es/1"), ("http://shop.org/3", "http://x.net/fr/9"), ("http://shop.org/3", "http://site.com/")]
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge(pages, spark.createDataFrame(made, "url string, target string")).collect()}
    assert got == {
        1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("com/", "allow"), 4: ("net/es/", "block"),
        5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow"), 11: (None, "block"),
    }
    html = '<html><link href="https://a.org/x" rel="canonical"><meta http-equiv="refresh" content="0; url=https://b.org/y"></html>'
    links = urls.page_links(spark.createDataFrame([("http://c.org", html), ("http://d.org", None)], "url string, html string"))
    assert {r.target for r in links.collect()} == {"https://a.org/x", "https://b.org/y"}


def test_relative_links(spark):
    targets = {
        "/es/x": "http://x.net/es/x", "//y.org/z": "http://y.org/z", "b?u=http://c.org": "http://x.net/en/b?u=http://c.org",
        "../es/./x": "http://x.net/es/x", "?p=2": "http://x.net/en/a?p=2", "https://z.org/": "https://z.org/", "mailto:a": None,
    }
    pages = [("http://x.net/en/a?p=1", f'<link rel="canonical" href="{t}">') for t in targets]
    links = urls.page_links(spark.createDataFrame(pages, "url string, html string")).collect()
    assert sorted(r.target for r in links) == sorted(filter(None, targets.values()))


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, simhash.one_per_group, secret_scan.find_secrets, mixing.sampling_plan,
    lambda d: tokenizer.encode_documents(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")),
    lambda d: language.identify(d, language.learn(d)),
    lambda d: embeddings.near_duplicates(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))),
    lambda d: neighbours.nearest(d.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).count() == 0
