"""Quality of a document by histogram gradient-boosted trees over its statistics.

Trees are grown on binned features and stored as flat arrays, so that scoring a
batch is a few array look-ups per tree level for all its documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, fold, labelled_sample
from mediaseam.llm.words import Words, word_chunks
from mediaseam.sources.tables import read_table

# Kinds of bytes counted: upper case, lower case, digits, line ends, sentence
# ends, other common punctuation, exclamation marks, symbols, parts of non-ASCII letters.
_KIND = np.full(256, 9, np.uint8)
for _kind, _characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                     b"\n", b".?", b",;:'\"()-", b"!", b"#*$%&|<>=_{}[]@\\/~^+", bytes(range(128, 256)))):
    _KIND[list(_characters)] = _kind


def statistics(words: Words) -> np.ndarray:
    """One row per text: size, shares of byte kinds, word lengths, repetition and closing symbols."""
    n = len(words.first) - 1
    size = np.diff(words.text_at)
    owner = np.repeat(np.arange(n, dtype=np.int32), size)
    kinds = np.bincount(owner * 10 + _KIND[words.data], minlength=10 * n).reshape(n, 10)
    count = np.diff(words.first)
    some = np.maximum(1, count)
    length = (words.end - words.start).astype(float)
    mean = np.bincount(words.text, length, n) / some
    spread = np.sqrt(np.maximum(0, np.bincount(words.text, length ** 2, n) / some - mean ** 2))
    hashes = words.hashes(lower=True)
    at, threes = words.windows(hashes, 3)
    ends = np.isin(_KIND[words.data[words.end - 1]], (6, 7)) if len(hashes) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(size), np.log1p(count), kinds / np.maximum(1, size)[:, None], mean, spread,
        _distinct(hashes, words.text, n) / some, _distinct(threes, words.text[at], n) / some,
        np.bincount(words.text, ends, n) / some, count / (1 + kinds[:, 3])])


def _distinct(codes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((codes, owner))
    codes, owner = codes[order], owner[order]
    new = np.ones(len(codes), bool)
    new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
    return np.bincount(owner[new], minlength=n)


@dataclass
class Trees:
    """All trees' nodes in flat arrays; a leaf points to itself."""

    base: float
    root: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.root:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
            total += self.value[node]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64,
              ridge: float = 2.0, least: float = 1.0) -> Trees:
    """Boost trees on the logistic loss; each level chooses splits from histograms of gradients.

    With one class only, no split gains anything and the score stays near that class.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)])
    score = np.full(len(y), np.log(share / (1 - share)))
    base = float(np.log(share / (1 - share)))
    root, nodes = [], []                                    # a node: feature, limit, left, right, value
    for _ in range(trees if len(y) else 0):
        p = 1 / (1 + np.exp(-score))
        g, h = y - p, p * (1 - p)
        root.append(len(nodes))
        place = np.full(len(y), len(nodes))
        nodes.append([0, np.inf, len(nodes), len(nodes), rate * g.sum() / (h.sum() + ridge)])
        level = [len(nodes) - 1]
        for _ in range(depth):
            first = level[0]
            here = place >= first
            slot = place[here] - first
            width = len(nodes) - first
            sums = np.stack([[np.bincount(slot * bins + b[here], w[here], width * bins).reshape(width, bins)
                              for w in (g, h)] for b in binned]).cumsum(-1)     # feature, g or h, node, bin
            total = sums[0, :, :, -1]
            gain = lambda a, b: a * a / (b + ridge)
            (gl, hl), (gt, ht) = sums.transpose(1, 0, 2, 3), total[:, None, :, None]
            better = gain(gl, hl) + gain(gt - gl, ht - hl) - gain(gt, ht)
            better[(hl < least) | (ht - hl < least)] = 0
            fresh = []
            for k in range(width):
                f, b = np.unravel_index(np.argmax(better[:, k]), better[:, k].shape)
                if better[f, k, b] <= 1e-6 or b >= len(cuts[f]):
                    continue
                node, kids = first + k, (len(nodes), len(nodes) + 1)
                mine = place == node
                low = mine & (binned[f] <= b)
                for kid, part in zip(kids, (low, mine & ~low)):
                    place[part] = kid
                    nodes.append([0, np.inf, kid, kid, rate * g[part].sum() / (h[part].sum() + ridge)])
                nodes[node][:4] = [int(f), cuts[f][b], *kids]
                fresh += kids
            if not fresh:
                break
            level = fresh
        score += np.asarray([n[4] for n in nodes])[place]
    feature, limit, left, right, value = zip(*nodes) if nodes else ([], [], [], [], [])
    return Trees(base, np.asarray(root, int), np.asarray(feature, int), np.asarray(limit, float), np.asarray(left, int),
                 np.asarray(right, int), np.asarray(value, float), depth)


def text_statistics(texts: list[str]) -> np.ndarray:
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    rows = [statistics(words) for _, words in word_chunks(batch)]
    return np.concatenate(rows) if rows else np.zeros((0, 18))


def quality_trees(docs: DataFrame, labels: DataFrame, usable, max_docs: int = 12_000, max_chars: int = 50_000) -> Trees:
    """Trees fitted to at most ``max_docs`` of the labelled documents that ``usable`` admits."""
    sample = labelled_sample(docs, labels, "quality", usable, max_docs, max_chars)
    return fit_trees(text_statistics(sample["text"].tolist()), sample["label"].to_numpy(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``quality_score``, the chance from 0 to 1 that a text is good.

    Null and empty texts have all statistics zero and are scored as such; equal
    texts get equal scores. Other columns stay; one named ``quality_score`` is
    replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(trees)
    docs = docs.drop("quality_score")
    row = F.struct(*docs.columns).alias("_row")
    kinds = docs.select(row).schema[0].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_chunks(batch, "_text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("_row"), pa.array(model.value.predict(statistics(words)))], ["_row", "quality_score"])

    found = docs.select(row, F.col("text").alias("_text")).mapInArrow(score, f"_row {kinds}, quality_score double")
    return found.select("_row.*", "quality_score")


FOLDS, HELD = 3, 1


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document; labels of every third document stay unseen, for measuring."""
    docs = documents(spark, base)
    held = fold(F.col("doc_id"), FOLDS) == HELD
    trees = quality_trees(docs, read_table(spark, base, "labels"), ~held)
    score = F.col("quality_score")
    return score_quality(docs.select("doc_id", "text"), trees).select(
        "doc_id", held.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
