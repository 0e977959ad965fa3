"""Aligned tokens of two tokenizers, against sets of common boundaries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cowrie.llm import alignment

DOCS = "doc_id long, text string, row string, links string"


@pytest.fixture(scope="module")
def aligner():
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.Aligner(alignment.ByteTokenizer(f"{folder}/byte_bpe_50k.json"), alignment.PieceTokenizer(f"{folder}/piece_bpe_32k.model"))


def made_texts():
    """Made-up texts, some of which hold the strings of special tokens."""
    rng = random.Random(1)
    parts = ["a", " the", "  ", "\n", "é", "中文", "😀", "1234", "'s", "====", " tokenizer", "<|endoftext|>", "</s>", " übermäßig"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return [*texts, *texts[:20], None, "", " ", "ﬁ x", "a ▁ b", "nul \u0000", "ab" * 60_000, "word " * 5_000]


def plain_groups(text, first, second):
    """Groups of ids (a, b) between the byte offsets where both tokenizers have a boundary."""
    if not text:
        return []
    letters = alignment._byte_letters()
    a = [(i, len(bytes(letters[c] for c in first.id_to_token(i)))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    whole, b = (" " + text).encode(), []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    if b"".join(piece for _, piece in b) != whole:
        return []
    ends = []
    for sizes in ([n for _, n in a], [len(piece) for _, piece in b]):
        at = 0
        ends.append([at := at + n for n in sizes])
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for (i, _), e in zip(side, found) if start < e <= end] for side, found in zip((a, b), ends)))
        start = end
    return groups


def test_statistics_match_common_boundaries(spark, aligner):
    folder, texts = os.environ["TOKENIZER_DIR"], made_texts()
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    # The quadratic plain search is left out for the long run; its round trip is checked.
    plain = [plain_groups(t, first, second) if len(t or "") < 50_000 else None for t in texts]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], DOCS)
    short = docs.where("text IS NULL OR length(text) < 50000")
    rows = {r.doc_id: r for r in alignment.alignment_statistics(short, aligner).collect()}
    listed = {r.doc_id: [(list(g.a), list(g.b)) for g in r.groups] for r in alignment.aligned_groups(docs, aligner).collect()}
    links = {i: Counter((a, b) for x, y in groups for a in x for b in y) for i, groups in enumerate(plain) if groups is not None}
    counts = Counter(pair for found in links.values() for pair in found)
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    assert len(listed) == len(texts) and len(rows) == len(texts) - 1
    for i, found in links.items():
        groups = plain[i]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert listed[i] == groups, texts[i]
        assert tuple(rows[i])[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), found.total(),
            sum(n for (a, b), n in found.items() if counts[a, b] == highest[a]), sum(n * counts[p] for p, n in found.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ), texts[i]
    assert sum(bool(groups) for groups in plain) > 100


def test_counts_joined_by_a_shuffle(spark, aligner, monkeypatch):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(made_texts()[:40])], DOCS)
    want = sorted(map(str, alignment.alignment_statistics(docs, aligner).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(str, alignment.alignment_statistics(docs, aligner).collect())) == want


def test_repeated_ids_and_empty_table(spark, aligner):
    rows = alignment.alignment_statistics(spark.createDataFrame([(None, "one two", "", ""), (1, "one two", "", ""), (1, "one", "", "")], DOCS), aligner)
    assert sorted((str(r.doc_id), r.n_a, r.count_sum) for r in rows.collect()) == [("1", 1, 3), ("1", 2, 5), ("None", 2, 5)]
    assert alignment.alignment_statistics(spark.createDataFrame([], DOCS), aligner).count() == 0
