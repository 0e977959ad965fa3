"""Language identification by prediction by partial matching (PPM).

For each language a context tree holds how often each byte followed each
context of up to three bytes.  A byte seen after the longest known context
costs its share there; otherwise an escape probability is paid and the next
shorter context decides, without the bytes already ruled out.  Frozen after
training, these give the exact length in bits that each language's coder needs
for a text.  The shortest code names the language.

As nothing adapts while a text is read, the trees are flattened to tables: the
context of every position is found with one lookup for each byte of context,
and its cost in all languages with one more.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowrie.llm.sampling import fold, per_class
from cowrie.llm.tables import read_table

#: Documents of each language that the trees are grown from.
SAMPLE_DOCUMENTS = 400
#: Bytes of context, and how often a context must occur to get a node.
ORDER, MIN_COUNT = 3, 16
#: Bytes that one pass looks at together.
CHUNK = 1 << 20
#: Contexts whose odds are worked out together, which bounds the memory of learning.
NODES_AT_ONCE = 512
UNKNOWN = "und"
NO_NODE, ROOT = 0, 1


class ContextTrees:
    """Context trees of several languages over one set of nodes."""

    def __init__(self, texts: dict[str, Iterable[str]]):
        self.languages = sorted(texts)
        if not texts:
            return
        samples = [np.frombuffer("\n".join(texts[x]).encode("utf-8", "replace"), np.uint8) for x in self.languages]
        samples = [np.concatenate([np.full(ORDER, 10, np.uint8), s]) for s in samples]
        self.child = np.zeros((2, 256), np.int32)
        nodes = [np.full(len(s) - ORDER, ROOT) for s in samples]
        # Only the odds after the last depth's contexts are kept, as the next depth starts from them.
        first, odds = ROOT, self._odds_at(samples, nodes, ROOT, np.full((1, 256, len(samples)), 1 / 256))
        bits = [self._bits(np.ones(odds.shape)), self._bits(odds)]
        for depth in range(1, ORDER + 1):
            keys = [n * 256 + s[ORDER - depth : len(s) - depth] for n, s in zip(nodes, samples)]
            keys = [np.where(n == NO_NODE, 0, k) for n, k in zip(nodes, keys)]
            found, counts = np.unique(np.concatenate(keys), return_counts=True)
            found = found[(counts >= MIN_COUNT) & (found >= 256)]
            parents, first = found // 256 - first, len(self.child)
            self.child = np.vstack([self.child, np.zeros((len(found), 256), np.int32)])
            self.child.reshape(-1)[found] = np.arange(first, first + len(found))
            nodes = [self.child.reshape(-1)[k] for k in keys]
            del keys
            shorter, odds = odds, []
            for start in range(0, len(found), NODES_AT_ONCE):
                some = self._odds_at(samples, nodes, first + start, shorter[parents[start : start + NODES_AT_ONCE]])
                bits.append(self._bits(some))
                if depth < ORDER:
                    odds.append(some)
            odds = np.concatenate(odds) if odds else shorter[:0]
        self.bits = np.concatenate(bits).reshape(-1, len(samples))

    @staticmethod
    def _bits(odds: np.ndarray) -> np.ndarray:
        return -np.log2(odds).astype(np.float32)

    @staticmethod
    def _odds_at(samples, nodes, first: int, shorter: np.ndarray) -> np.ndarray:
        """Probability of each byte after the contexts from ``first`` on, given those
        after the next shorter contexts (escape method C with exclusion)."""
        size = len(shorter)
        seen = np.zeros(shorter.shape)
        for i, (sample, node) in enumerate(zip(samples, nodes)):
            here = (node >= first) & (node < first + size)
            flat = (node[here] - first) * 256 + sample[ORDER:][here]
            seen[:, :, i] = np.bincount(flat, minlength=size * 256).reshape(size, 256)
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        left = np.where(seen > 0, 0, shorter).sum(1, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        return np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * shorter / np.maximum(left, 1e-12))

    def code_lengths(self, text: str) -> tuple[np.ndarray, int]:
        """Bits that each language needs for ``text``, and its bytes."""
        raw = np.frombuffer(b"\n" * ORDER + text.encode("utf-8", "replace"), np.uint8)
        child, total = self.child.reshape(-1), np.zeros(len(self.languages))
        for start in range(ORDER, len(raw), CHUNK):
            end = min(start + CHUNK, len(raw))
            node = np.full(end - start, ROOT, np.int32)
            deepest = node
            for depth in range(1, ORDER + 1):
                node = child[node * 256 + raw[start - depth : end - depth]]
                deepest = np.maximum(deepest, node)
            total += self.bits[deepest * 256 + raw[start:end]].sum(0, dtype=np.float64)
        return total, len(raw) - ORDER

    def identify(self, text: str | None) -> tuple[str, float, float]:
        """Language, its probability if all are equally likely beforehand, and
        bits a byte in it."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, 0.0
        lengths, size = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(lengths[best] - lengths).sum()), float(lengths[best] / size)


def learn(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ContextTrees:
    """Grow the trees from documents (``doc_id``, ``text``, ``lang``), at most
    ``sample_documents`` of each language."""
    sample = per_class(labelled.select("doc_id", "text", "lang"), "lang", sample_documents)
    rows = sample.select("lang", "text").toPandas()
    return ContextTrees({lang: group.tolist() for lang, group in rows.groupby("lang")["text"]})


def identify(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte`` to documents,
    judged by their whole ``text`` alone.

    A NULL text or one without any letter gets ``und`` and score 0, and so does
    every text if no language was learned.  Ties go to the alphabetically first
    language."""

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trees.identify(t) for t in texts], columns=["lang_pred", "score", "bits_per_byte"])

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "bits_per_byte")]
    return docs.withColumn("_found", predict("text")).select(*kept, "_found.*")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict the language of every row of ``documents``.  A quarter of the
    rows is held out of training, to measure accuracy on."""
    docs = read_table(spark, location, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    trees = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), trees).drop("text")
