"""Byte-level BPE encoding and decoding in linear time.

BPE replaces the lowest-ranked adjacent pair again and again.  The same tokens
come out without any merging: a sequence of tokens is the BPE encoding of its
bytes exactly if every two neighbours are, as a pair, the encoding of theirs.
So the encoder takes the longest vocabulary entry at each position, checks it
against its left neighbour, tries shorter entries where the pair is not
compatible, and steps back where none is left.  An Aho-Corasick automaton over
the vocabulary, with bytes mapped to Latin-1 characters, finds the longest
entries; whether two tokens are compatible is remembered.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cowrie.llm.tables import read_table

#: Splits text into contractions, words, numbers, symbols and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Encoded pieces and compatible pairs that one task remembers.
REMEMBERED = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks by token from a file of lines ``base64-token rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCodec:
    """Encoder and decoder for one vocabulary, without special tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.compatible = lru_cache(REMEMBERED)(self._compatible)
        self.shorter = lru_cache(REMEMBERED)(self._shorter)
        self.encode_piece = lru_cache(REMEMBERED)(self._encode_piece)

    def __reduce__(self):
        return BytePairCodec, (self.ranks, self.pattern)

    def merged(self, piece: bytes) -> list[int]:
        """The encoding by definition: merge the lowest-ranked pair first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            joined = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            best = min(joined)
            if best == 1 << 60:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _compatible(self, left: int, right: int) -> bool:
        return self.merged(self.tokens[left] + self.tokens[right]) == [left, right]

    def _shorter(self, token: int) -> int | None:
        """The longest vocabulary entry that starts ``token`` and isn't it."""
        raw = self.tokens[token]
        return next((self.ranks[raw[:n]] for n in range(len(raw) - 1, 0, -1) if raw[:n] in self.ranks), None)

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        raw = piece.encode("utf-8", "surrogatepass")
        if raw in self.ranks:
            return (self.ranks[raw],)
        text, tokens, compatible = raw.decode("latin-1"), self.tokens, self.compatible
        longest = self.automaton.iter_long(text)
        path: list[int] = []
        position = 0
        while position < len(raw):
            _, token = next(longest)
            if path and not compatible(path[-1], token):
                while token is None or path and not compatible(path[-1], token):
                    if token is None:
                        token = path.pop()
                        position -= len(tokens[token])
                    token = self.shorter(token)
                longest = self.automaton.iter_long(text, position + len(tokens[token]))
            path.append(token)
            position += len(tokens[token])
        return tuple(path)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in map(self.encode_piece, self.split(text)):
            ids += piece
        return ids

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encoder(ranks_path: str):
    """A column function from text to ``array<int>`` token ids; NULL is read
    as the empty text.  The rank file is read once, on the driver."""
    codec = BytePairCodec(read_ranks(ranks_path))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([np.array(codec.encode(t or ""), dtype=np.int32) for t in texts], dtype=object)

    return encode


def decoder(ranks_path: str):
    """A column function from ``array<int>`` token ids to the bytes they stand
    for; NULL gives NULL."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}

    @F.pandas_udf(T.BinaryType())
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else b"".join(map(tokens.__getitem__, i.tolist())) for i in ids], dtype=object)

    return decode


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of every document (``doc_id``,
    ``text``).  NULL and empty texts have no tokens; repeated rows are encoded
    like others; other columns are ignored."""
    encoded = docs.select("doc_id", encoder(ranks_path)("text").alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def digester(ranks_path: str):
    """A column function from token ids to their number, the SHA-256 of the
    decimal ids joined by commas, and that of the bytes they decode to."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    decimals = {rank: str(rank) for rank in tokens}

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(ids: pd.Series) -> pd.DataFrame:
        rows = []
        for row in map(np.ndarray.tolist, ids):
            listed, decoded = ",".join(map(decimals.__getitem__, row)).encode(), b"".join(map(tokens.__getitem__, row))
            rows.append((len(row), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, location: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode the ``documents`` table and return, for each document,
    the number of tokens and the SHA-256 of its ids and of its decoded bytes,
    for comparing corpora and tokenizer releases without storing the tokens."""
    ranks_path = ranks_path or default_ranks()
    docs = read_table(spark, location, "documents")
    # One function takes all digests, so that each text is encoded only once.
    digests = digester(ranks_path)(encoder(ranks_path)("text"))
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")
