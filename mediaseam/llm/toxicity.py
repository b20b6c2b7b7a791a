"""Toxic spans by a linear-chain conditional random field over words.

The field tags every word as clean or toxic from its own spelling and from its
neighbours' tags. Forward-backward marginals give the offending stretches of a
text and, summed up, a score for the whole document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, fitted, fold, in_order, labelled_rows
from mediaseam.llm.words import Words, mix, word_chunks
from mediaseam.sources.tables import read_table

SLOTS = 1 << 18
PREFIXES = (3, 4, 5, 6, 7)
# Words tagged side by side, and how many more on either side settle the chain.
BLOCK, MARGIN = 192, 32


def word_features(words: Words) -> np.ndarray:
    """Table slots of each word's features: its lower-case spelling and its first bytes."""
    run = words.running(lower=True)
    columns = [run.between(words.start, words.end)]
    for n in PREFIXES:
        columns.append(run.between(words.start, np.minimum(words.start + n, words.end)))
    return np.stack([(mix(c, k) % np.uint64(SLOTS)).astype(np.int64) + k * SLOTS for k, c in enumerate(columns)])


def blocks(words: Words) -> np.ndarray:
    """Word positions of overlapping blocks, one row each; -1 where a text has no word."""
    sizes = np.diff(words.first)
    count = -(-sizes // BLOCK)
    text = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    at = (words.first[text] + nth * BLOCK - MARGIN)[:, None] + np.arange(BLOCK + 2 * MARGIN)
    inside = (at >= words.first[text][:, None]) & (at < words.first[text + 1][:, None])
    return np.where(inside, at, -1)


@dataclass
class Field:
    """Weights of the words' features, tag-to-tag weights, and the document score's."""

    weights: np.ndarray
    step: np.ndarray                   # step[a, b]: weight of tag b after tag a
    score: np.ndarray                  # of 1, log(1 + expected toxic words), largest marginal, toxic share

    def marginals(self, odds: np.ndarray, pairs: bool = False):
        """Chance of the toxic tag for each column's position, given exp(emission) ``odds``.

        Both passes carry the ratio of the two tags' sums, which never
        overflows. ``pairs`` also returns the chance of each tag pair.
        """
        t = np.exp(self.step)
        ahead, behind = np.empty_like(odds), np.empty_like(odds)
        r = odds[:, 0]
        ahead[:, 0] = r
        for i in range(1, odds.shape[1]):
            r = odds[:, i] * (t[0, 1] + t[1, 1] * r) / (t[0, 0] + t[1, 0] * r)
            ahead[:, i] = r
        b = np.ones(len(odds), odds.dtype)
        behind[:, -1] = 1
        for i in range(odds.shape[1] - 2, -1, -1):
            r = odds[:, i + 1] * b
            b = (t[1, 0] + t[1, 1] * r) / (t[0, 0] + t[0, 1] * r)
            behind[:, i] = b
        toxic = ahead * behind
        toxic = toxic / (1 + toxic)
        if not pairs:
            return toxic
        left, right = ahead[:, :-1], odds[:, 1:] * behind[:, 1:]
        joint = np.stack([np.ones_like(left) * t[0, 0], right * t[0, 1], left * t[1, 0], left * right * t[1, 1]])
        return toxic, joint / joint.sum(0)

    def tag(self, words: Words) -> np.ndarray:
        """Marginal of every word."""
        emission = self.weights[word_features(words)].sum(0)
        at = blocks(words)
        odds = np.exp(np.clip(np.where(at >= 0, emission[at] if len(emission) else 0, 0), -30, 30))
        # Positions outside the text say nothing of either tag and come first or last.
        core = slice(MARGIN, MARGIN + BLOCK)
        chance = self.marginals(odds)[:, core]
        out = np.zeros(len(emission))
        out[at[:, core][at[:, core] >= 0]] = chance[at[:, core] >= 0]
        return out

    def document(self, words: Words, chance: np.ndarray) -> np.ndarray:
        """Columns of the document score, one row per text."""
        n = len(words.first) - 1
        expected = np.bincount(words.text, chance, n)
        most = np.zeros(n)
        np.maximum.at(most, words.text, chance)
        return np.stack([np.ones(n), np.log1p(expected), most, expected / np.maximum(1, np.diff(words.first))], 1)


def least_windows(words: Words) -> np.ndarray:
    """Each text's smallest hash of three words, which most of its near copies share."""
    at, hashes = words.windows(words.hashes(lower=True), 3)
    least = words.text_at[:-1].astype(np.uint64) + np.uint64((1 << 64) - (1 << 32))
    np.minimum.at(least, words.text[at], hashes)
    return least


def word_labels(features: np.ndarray, text: np.ndarray, toxic: np.ndarray, family: np.ndarray,
                min_texts: int = 5, min_share: float = 0.97) -> np.ndarray:
    """Words of toxic texts whose spelling hardly occurs in clean ones.

    A family of near copies counts as one text, since all its words recur.
    Shares are between rates, so that it doesn't matter how many texts of
    either kind there are.
    """
    label = np.zeros(features.shape[1], bool)
    rates = []
    for kind in (True, False):
        mine = toxic[text] == kind
        pairs = [np.unique(f[mine].astype(np.int64) * len(toxic) + family[text[mine]]) // len(toxic) for f in features]
        rates.append(np.bincount(np.concatenate(pairs), minlength=SLOTS * len(features)))
    bad, good = rates
    share = bad / max(1, toxic.sum()) / (bad / max(1, toxic.sum()) + (good + 0.5) / max(1, (~toxic).sum()))
    telling = (bad >= min_texts) & (share >= min_share)
    for f in features:
        label |= telling[f]
    return label & toxic[text]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def fit_field(texts: list[str], toxic: np.ndarray, passes: int = 4, rate: float = 0.5, seed: int = 3) -> Field:
    """Fit the field to labelled texts: tags on three quarters of them, the document score on the rest.

    Without texts of both kinds the score stays at the share of toxic ones.
    """
    toxic = np.asarray(toxic).astype(bool)
    field = Field(np.zeros(SLOTS * (1 + len(PREFIXES)), np.float32), np.zeros((2, 2)), np.zeros(4))
    if toxic.all() or not toxic.any():
        field.score[0] = 3.0 if len(toxic) and toxic.all() else -3.0
        return field
    held = np.random.default_rng(seed).random(len(texts)) < 0.25
    batch = pa.RecordBatch.from_pydict({"text": pa.array(np.asarray(texts, object)[~held], pa.string())})
    rng, known = np.random.default_rng(seed), toxic[~held]
    parts, n_words, n_texts = [], 0, 0
    for part, words in word_chunks(batch):
        at = blocks(words)[:, MARGIN:MARGIN + BLOCK]
        parts.append((word_features(words).astype(np.int32), words.text + n_texts, least_windows(words),
                      np.where(at >= 0, at + n_words, -1)))
        n_words, n_texts = n_words + len(words.start), n_texts + len(part)
    features = np.concatenate([p[0] for p in parts], 1)
    text, least, at = (np.concatenate([p[i] for p in parts]) for i in (1, 2, 3))
    del parts
    tags = word_labels(features, text, known, np.unique(least, return_inverse=True)[1])
    rows = [at[i:i + 256] for i in range(0, len(at), 256)]
    seen = np.full(len(field.weights), 1e-3, np.float32)
    seen_step = np.full((2, 2), 1e-3)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            at = rows[k]
            real = at >= 0
            emission = np.where(real, field.weights[features[:, at]].sum(0), 0)
            chance, joint = field.marginals(np.exp(np.clip(emission, -30, 30)), pairs=True)
            y = np.where(real, tags[at], 0)
            slope = np.where(real, y - chance, 0)
            busy = np.abs(slope) > 1e-4
            used = features[:, at[busy]]
            slots, where = np.unique(used, return_inverse=True)
            g = np.bincount(where.ravel(), np.tile(slope[busy], len(features)), len(slots)) - 1e-3 * field.weights[slots]
            seen[slots] += g * g
            field.weights[slots] += rate * g / np.sqrt(seen[slots])
            both = real[:, 1:] & real[:, :-1]
            pair = (2 * y[:, :-1] + y[:, 1:]).astype(int)
            g = (np.bincount(pair[both], minlength=4) - joint[:, both].sum(1)).reshape(2, 2) - 1e-2 * field.step
            seen_step += g * g
            field.step += 0.1 * g / np.sqrt(seen_step)
    x = []
    batch = pa.RecordBatch.from_pydict({"text": pa.array(np.asarray(texts, object)[held], pa.string())})
    for part, words in word_chunks(batch):
        x.append(field.document(words, field.tag(words)))
    if x:
        field.score = fit_logistic(np.concatenate(x), toxic[held])
    return field


def toxic_field(docs: DataFrame, labels: DataFrame, usable, max_docs: int = 5000, max_chars: int = 20_000) -> Field:
    """A field fitted to at most ``max_docs`` of the labelled documents that ``usable`` admits."""
    def fit(rows: pd.DataFrame) -> Field:
        sample = in_order(rows, max_docs)
        return fit_field(sample["text"].tolist(), sample["label"].to_numpy())

    return fitted(labelled_rows(docs, labels, "toxic", usable, max_docs, max_chars), fit)


def score_toxicity(docs: DataFrame, field: Field, spans: bool = True) -> DataFrame:
    """``docs`` with a struct ``toxicity``: ``score`` from 0 to 1 and the offending ``spans``.

    A span joins neighbouring words with a marginal of one half or more; start
    and end count code points, the end excluded. Null and empty texts have no
    words, hence no spans, and get the score of a text without toxic words.
    Rows are scored one by one. Other columns stay; one named ``toxicity`` is
    replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(field)
    docs = docs.drop("toxicity")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = model.value
        for batch in batches:
            for part, words in word_chunks(batch, "_text"):
                chance = field.tag(words)
                value = 1 / (1 + np.exp(-np.clip(field.document(words, chance) @ field.score, -30, 30)))
                columns = [pa.array(value)]
                if spans:
                    columns.append(toxic_spans(words, chance >= 0.5))
                fields = [pa.field("score", pa.float64()), pa.field("spans", pa.list_(span))][:len(columns)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("_row"), pa.StructArray.from_arrays(columns, fields=fields)], ["_row", "toxicity"])

    def toxic_spans(words: Words, bad: np.ndarray) -> pa.Array:
        characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        at = np.flatnonzero(bad)
        joined = np.zeros(len(at), bool)
        joined[1:] = (np.diff(at) == 1) & (words.text[at[1:]] == words.text[at[:-1]])
        start, end = at[~joined], at[np.append(~joined[1:], True)] if len(at) else at
        base = characters[words.text_at[words.text[start]]]
        pairs = pa.StructArray.from_arrays([pa.array(characters[words.start[start]] - base),
                                            pa.array(characters[words.end[end]] - base)], fields=list(span))
        owned = np.searchsorted(words.text[start], np.arange(len(words.first)))
        return pa.ListArray.from_arrays(pa.array(owned, pa.int32()), pairs)

    row = F.struct(*docs.columns).alias("_row")
    kinds = docs.select(row).schema[0].dataType.simpleString()
    found = docs.select(row, F.col("text").alias("_text")).mapInArrow(
        score, f"_row {kinds}, toxicity struct<score: double{', spans: array<struct<start: bigint, end: bigint>>' * spans}>")
    return found.select("_row.*", "toxicity")


FOLDS = 5


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document; labels of every fifth document stay unseen, for measuring."""
    docs = documents(spark, base)
    field = toxic_field(docs, read_table(spark, base, "labels"), fold(F.col("doc_id"), FOLDS) != 0)
    score = F.col("toxicity.score")
    return score_toxicity(docs.select("doc_id", "text"), field, spans=False).select(
        "doc_id", (fold(F.col("doc_id"), FOLDS) == 0).alias("held_out"), score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"))
