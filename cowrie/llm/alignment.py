"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cut a text's bytes into intervals.  All intervals of both, sorted by
their start, are coalesced: a group ends where a start reaches the largest end so
far, which is where both tokenizers have a boundary.  Tokens of a group cover the
same bytes, so they are linked.  How many documents link two token ids tells which
entries of the two vocabularies stand for each other.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cowrie.llm.tables import read_table
from cowrie.llm.tokenizer import SPLIT_PATTERN, BytePairCodec
from cowrie.sources.tables import saved

#: Characters of text that a task aligns at once; a longer text is aligned alone.
BLOCK_CHARS = 1 << 20
#: Runs without a break that tiktoken's pattern search has no room for.
LONG_RUN = r"\S{100000}|\s{100000}"
#: Distinct linked pairs up to which their counts are sent to every executor (about
#: 100 MB); more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

GROUPS = "groups array<struct<a:array<int>,b:array<int>>>"
COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<a:int,b:int,times:long>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes for themselves, the others for the letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level BPE vocabulary from a ``tokenizer.json`` file, without special
    tokens: their strings in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parsed = json.load(file)
        letters, special = _byte_letters(), {t["content"] for t in parsed["added_tokens"]}
        ids = {token: i for token, i in parsed["model"]["vocab"].items() if token not in special}
        merged = [pair.split(" ") if isinstance(pair, str) else pair for pair in parsed["model"]["merges"]]
        order = [ids["".join(pair)] for pair in merged]
        if order != sorted(order):
            raise ValueError(f"{path}: the ids don't follow the order of the merges")
        self.tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in ids.items()}

    def __getstate__(self):
        return {"tokens": self.tokens}

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {token: i for i, token in self.tokens.items()}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def codec(self) -> BytePairCodec:
        return BytePairCodec(self.ranks)

    def encode(self, texts: list[str]) -> list[list[int]]:
        long_run = regex.compile(LONG_RUN).search
        return [(self.codec.encode if long_run(text) else self.encoding.encode_ordinary)(" " + text) for text in texts]


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text by itself."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.model = file.read()

    def __getstate__(self):
        return {"model": self.model}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        piece, is_byte = self.processor.id_to_piece, self.processor.is_byte
        raw = lambda i: bytes([int(piece(i)[3:5], 16)]) if is_byte(i) else piece(i).replace("▁", " ").encode()
        return {i: raw(i) for i in range(self.processor.get_piece_size())}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run, one after the other."""
    ends = sizes.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of ``times`` of each."""
    order = keys.argsort(kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Aligner:
    """Two tokenizers, and what stands before each of their tokens in a digest: a comma,
    the ``|`` between the sides of a group, or the ``;`` between groups."""

    def __init__(self, first, second):
        self.tokenizers = first, second

    @cached_property
    def width(self) -> int:
        return max(max(tokenizer.tokens) for tokenizer in self.tokenizers) + 1

    @cached_property
    def written(self) -> np.ndarray:
        return np.array([f"{mark}{i}" for mark in ",|;" for i in range(self.width)], object)


class Aligned:
    """The tokens of several texts by both tokenizers, in groups.

    All texts lie behind each other on one line of bytes.  ``ids``, ``side`` (0 for the
    first tokenizer, 1 for the second), ``group`` and ``text`` describe the tokens in the
    order of their groups, the first tokenizer's before the second's.  NULL and empty
    texts have no tokens, nor do texts that a tokenizer doesn't reproduce exactly."""

    def __init__(self, texts: list[str | None], aligner: Aligner):
        given = [i for i, text in enumerate(texts) if text]
        encoded = [tokenizer.encode([texts[i] for i in given]) for tokenizer in aligner.tokenizers]
        tokens = [tokenizer.tokens for tokenizer in aligner.tokenizers]
        kept = []
        for place, i in enumerate(given):
            whole = (" " + texts[i]).encode("utf-8", "surrogatepass")
            if all(b"".join(map(t.get, e[place], (b"",) * len(e[place]))) == whole for t, e in zip(tokens, encoded)):
                kept.append(place)
        ids, texts_of, starts, ends = [], [], [], []
        for known, lists in zip(tokens, encoded):
            lists = [lists[place] for place in kept]
            side_ids = np.fromiter(chain.from_iterable(lists), np.int64)
            lengths = np.zeros(max(known) + 1, np.int64)
            lengths[list(known)] = list(map(len, known.values()))
            end = lengths[side_ids].cumsum()
            ids.append(side_ids)
            ends.append(end)
            starts.append(end - lengths[side_ids])
            texts_of.append(np.repeat(np.array([given[place] for place in kept], np.int64), list(map(len, lists))))
        side = np.repeat([0, 1], list(map(len, ids)))
        ids, text, start, end = map(np.concatenate, (ids, texts_of, starts, ends))
        order = np.lexsort((side, start))
        reached = np.maximum.accumulate(end[order])
        breaks = np.ones(len(order), bool)
        breaks[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = breaks.cumsum() - 1
        order = np.lexsort((side, group))  # keeps each side's tokens in their order
        self.aligner, self.count = aligner, len(texts)
        self.ids, self.side, self.group, self.text = ids[order], side[order], group[order], text[order]

    def per_text(self, chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen tokens each text has."""
        return np.bincount(self.text[chosen], minlength=self.count)

    @cached_property
    def sides(self) -> list[np.ndarray]:
        return [self.side == 0, self.side == 1]

    @cached_property
    def first_of_group(self) -> np.ndarray:
        return np.diff(self.group, prepend=-1) > 0

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, first id, second id and times of the id pairs that share a group.

        Repeated ids of a group are counted before they are paired, so a long run of
        one character costs no more than a word."""
        width = self.aligner.width
        (a, a_times), (b, b_times) = (_summed((self.group * width + self.ids)[s], np.ones(s.sum(), np.int64)) for s in self.sides)
        groups = int(self.group.max(initial=-1)) + 1
        partners = np.bincount(b // width, minlength=groups)
        first = partners.cumsum() - partners
        group = a // width
        b_at = _runs(first[group], partners[group])
        a_at = np.repeat(np.arange(len(a)), partners[group])
        text = self.text[self.first_of_group][group[a_at]]
        keys, times = _summed((text * width + a[a_at] % width) * width + b[b_at] % width, a_times[a_at] * b_times[b_at])
        return keys // (width * width), keys // width % width, keys % width, times

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty for
        texts without tokens."""
        mark = np.where(self.first_of_group, 2, np.diff(self.side, prepend=0) > 0)
        written = self.aligner.written[mark * self.aligner.width + self.ids].tolist()
        ends = np.bincount(self.text, minlength=self.count).cumsum().tolist()
        rows = ("".join(written[start:end])[1:] for start, end in zip([0, *ends], ends))
        return [row and hashlib.sha256(row.encode()).hexdigest() for row in rows]

    def group_lists(self) -> pa.Array:
        """Each text's groups with the ids of both sides."""
        groups = int(self.group.max(initial=-1)) + 1
        lists = []
        for chosen in self.sides:
            sizes = np.bincount(self.group[chosen], minlength=groups)
            lists.append(pa.ListArray.from_arrays(_offsets(sizes), pa.array(self.ids[chosen], pa.int32())))
        return pa.ListArray.from_arrays(_offsets(self.per_text(self.first_of_group)), pa.StructArray.from_arrays(lists, ["a", "b"]))

    def counts(self) -> list[pa.Array]:
        """The columns of ``COUNTS``."""
        text, a, b, times = self.links()
        linked = np.bincount(text, times, self.count).astype(np.int64)
        pairs = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times)], fields=list(_LINK))
        pairs = pa.ListArray.from_arrays(_offsets(np.bincount(text, minlength=self.count)), pairs)
        numbers = [self.per_text(chosen) for chosen in (*self.sides, self.first_of_group)]
        return [*map(pa.array, (*numbers, linked)), pa.array(self.digests(), pa.string()), pairs]


def _offsets(sizes: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], sizes.cumsum()]), pa.int32())


def _blocks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _per_document(docs: DataFrame, aligner: Aligner, columns: str, result) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``result`` takes from a block's alignment."""
    names = [column.split()[0] for column in columns.split("<")[0].split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, start = batch.column(0), 0
            for block in _blocks(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([ids.slice(start, len(block)), *result(Aligned(block, aligner))], ["doc_id", *names])
                start += len(block)

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(align, f"doc_id {doc_id}, {columns}")


def aligned_groups(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """``doc_id`` and ``groups`` of every document (``doc_id``, ``text``): the smallest
    runs of tokens of both tokenizers that cover the same bytes, in order.

    ``groups`` is empty for NULL and empty texts and for those that a tokenizer doesn't
    reproduce exactly.  Repeated rows are aligned like others; other columns are ignored."""
    return _per_document(docs, aligner, GROUPS, lambda aligned: [aligned.group_lists()])


def link_counts(documents: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``documents``, the number of rows that link the two ids, and
    ``best``, whether no other partner of ``a`` has a higher number."""
    pairs = documents.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("documents"))
    # A window holds one row for each entry of the second vocabulary at most.
    highest = F.max("documents").over(Window.partitionBy("a"))
    return pairs.select("a", "b", "documents", (F.col("documents") == highest).alias("best"))


def alignment_statistics(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """How well two tokenizers agree on each document (``doc_id``, ``text``).

    Returns for every row the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links (pairs of tokens that share a group), ``n_best`` (links to a partner that is
    linked to the first token's id in most documents, ties included), ``count_sum``
    (the documents that hold each link's id pair, added up) and ``groups_sha256``.

    Rows without tokens (see :func:`aligned_groups`) have zeros and an empty digest."""
    rows = _per_document(docs, aligner, COUNTS, Aligned.counts)
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    counts = saved(link_counts(rows), "link-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*").join(counts, ["a", "b"])
    best = F.when(F.col("best"), F.col("times")).otherwise(0)
    sums = links.groupBy("row").agg(F.sum(best).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    joined = rows.drop("links").join(sums, "row", "left")
    return joined.select("doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, location: str, folder: str | None = None) -> DataFrame:
    """Agreement of a byte-level vocabulary and a SentencePiece model on the
    ``documents`` table, to judge whether a model's token embeddings can move from one
    to the other.  ``folder`` holds both files; the default is TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligner = Aligner(ByteTokenizer(f"{folder}/byte_bpe_50k.json"), PieceTokenizer(f"{folder}/piece_bpe_32k.model"))
    return alignment_statistics(read_table(spark, location, "documents"), aligner)
