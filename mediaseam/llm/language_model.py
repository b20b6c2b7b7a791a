"""Scoring of texts by context-tree weighting over their bytes.

A text is read as its lower-case words, each with a closing blank. Each byte is
eight binary decisions. A decision is predicted after every context from none to
``DEPTH`` preceding bytes, which run over blanks into the words before, each by a
Krichevsky-Trofimov estimate, and the contexts are weighted by how well they
explained the training texts. The tree has a node for every context that occurs,
so it grows with the texts; tasks weight its branches. Unigram counts of the words serve as a baseline.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import Successive, documents, fold, partitions, stored
from mediaseam.llm.words import LOWER, Words, word_chunks

DEPTH = 5
# A word with at least 1 / FREQUENT of all training tokens is known everywhere;
# there can't be more than FREQUENT of them. Others are looked up by a join, and
# so are grams but for the FREQUENT_GRAMS most frequent ones.
FREQUENT = 1 << 20
FREQUENT_GRAMS = 1 << 19
BLANK = 0x20
# Scores of grams are whole numbers of this size: their sum doesn't depend on its order.
UNIT = 1e-6
# Bytes of text, and rows, of which a task holds all words or grams at once.
PART_BYTES, PART_ROWS = 1 << 18, 1000
# Different grams that a task holds before it passes them on, and how many more it gathers before it adds them up.
HELD_GRAMS, NEW_GRAMS = 1 << 21, 1 << 18
# Grams weighted at once; in a branch of the tree that is split no further, unless
# it holds less than 1 / SPLITS of all.
TASK_GRAMS, BRANCH_GRAMS, SPLITS = 1 << 14, 1 << 20, 1 << 10


def grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``DEPTH`` bytes before it as one integer, and where each text's begin.

    The byte itself is lowest, the one before it next. Zeros stand before a text.
    """
    size = words.end - words.start + 1
    after = np.cumsum(size)
    at = np.arange(size.sum()) + np.repeat(words.start - (after - size), size)
    at[after - 1] = 0
    byte = LOWER[words.data[at]].astype(np.uint64)
    byte[after - 1] = BLANK
    code = byte.copy()
    for d in range(1, DEPTH + 1):
        code[d:] |= byte[:-d] << np.uint64(8 * d)
    first = np.append(0, after)[words.first]
    for d in range(DEPTH):
        early = first[:-1][first[:-1] + d < first[1:]] + d
        code[early] &= np.uint64((1 << 8 * (d + 1)) - 1)
    return code, first


def count_grams(docs: DataFrame, weight: int = 1) -> DataFrame:
    """``gram`` and its ``count`` in parts of the texts, times ``weight``."""
    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        code = np.concatenate([h[0] for h in held])
        order = np.argsort(code)
        code = code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        return code[first], np.add.reduceat(np.concatenate([h[1] for h in held])[order], first)

    def passed_on(code: np.ndarray, number: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(code.view(np.int64)), pa.array(number * weight)], ["gram", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for _, words in word_chunks(batch, chunk_bytes=PART_BYTES):
                held.append(np.unique(grams(words)[0], return_counts=True))
                if sum(len(h[0]) for h in held[1:]) > NEW_GRAMS:
                    held = [merged(held)]
                    if len(held[0][0]) > HELD_GRAMS:
                        yield passed_on(*held.pop())
        if held:
            yield passed_on(*merged(held))
        # The worker goes on to other tasks and would keep the memory of these texts.
        pa.default_memory_pool().release_unused()

    # Texts share most grams, so few long tasks pass on far fewer rows than many short ones.
    tasks = 4 * docs.sparkSession.sparkContext.defaultParallelism
    return docs.select("text").coalesce(tasks).mapInArrow(count, "gram bigint, count bigint")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive x, by Stirling's series from x + 6 on."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y * y * y) - shift


@dataclass
class Level:
    """Nodes of one context length, sorted by ``key``: the context, nearest byte first, and the bits decided so far."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    both: np.ndarray            # log weight of all ways to predict here, by this context or longer ones
    weight: np.ndarray          # this context's share of it

    @classmethod
    def of(cls, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[Level, np.ndarray]:
        """The level made up by rows that may share a node, and which node each row belongs to."""
        key, at = np.unique(keys, return_inverse=True)
        zeros, ones = (np.bincount(at, x, len(key)) for x in (zeros, ones))
        seen = zeros + ones
        own = np.where(seen > 0, _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(seen + 1) - np.log(np.pi), 0.0)
        if below is None:
            return cls(key, zeros, ones, own, np.ones(len(key))), at
        below = np.bincount(at, below, len(key))
        both = np.logaddexp(own, below) - np.log(2)
        return cls(key, zeros, ones, both, np.exp(own - np.log(2) - both)), at

    def parents(self) -> np.ndarray:
        """Keys of the nodes one context byte shorter."""
        return (self.key >> 16 << 8) | (self.key & 255)

    def chances(self, above: np.ndarray) -> np.ndarray:
        """What shorter contexts add to the chance of a one, the share left to longer ones, and the chance without them."""
        added, left, shorter = above
        seen = self.zeros + self.ones
        own = (self.ones + 0.5) / (seen + 1)
        return np.stack([added + left * self.weight * own, left * (1 - self.weight), np.where(seen > 0, added + left * own, shorter)])


START = np.array([[0.0], [1.0], [0.5]])


def nearest_first(gram: np.ndarray) -> np.ndarray:
    """The contexts of grams as integers, the nearest byte highest."""
    context = np.zeros(len(gram), np.int64)
    for d in range(1, DEPTH + 1):
        context = (context << 8) | ((gram >> 8 * d) & 255)
    return context


@dataclass
class Branches:
    """Whole branches of the context tree; ``cut`` is the context length at which a gram's branch begins."""

    levels: dict[int, Level]
    inner: dict[int, np.ndarray]        # nodes of a level whose parent is here too
    parent: dict[int, np.ndarray]       # and the place of that parent in the level above
    decision: np.ndarray                # the eight deepest nodes of every gram
    one: np.ndarray

    @classmethod
    def of(cls, gram: np.ndarray, count: np.ndarray, cut: np.ndarray) -> Branches:
        byte, bit = (gram & 255)[:, None], np.arange(8)
        one = (byte >> (7 - bit)) & 1
        keys = (nearest_first(gram)[:, None] << 8) | (1 << bit) | (byte >> (8 - bit))
        level, at = Level.of(keys.ravel(), (count[:, None] * (1 - one)).ravel(), (count[:, None] * one).ravel(), None)
        begins = np.zeros(len(level.key), np.int64)
        begins[at] = np.repeat(cut, 8)
        levels, inner, parent, deepest = {DEPTH: level}, {}, {}, at
        for d in range(DEPTH, 0, -1):
            inner[d] = np.flatnonzero(begins < d)
            if not len(inner[d]):
                break
            some = inner[d]
            above, parent[d] = Level.of(level.parents()[some], level.zeros[some], level.ones[some], level.both[some])
            higher = np.zeros(len(above.key), np.int64)
            higher[parent[d]] = begins[some]
            level, begins, levels[d - 1] = above, higher, above
        return cls(levels, inner, parent, deepest.reshape(-1, 8), one)

    def tops(self) -> Iterator[tuple[int, np.ndarray, Level, np.ndarray]]:
        """Context length, places, level and parents' keys of the nodes whose parent lies outside."""
        for d, level in self.levels.items():
            outer = np.setdiff1d(np.arange(len(level.key)), self.inner.get(d, np.zeros(0, int)), assume_unique=True)
            yield d, outer, level, level.parents()[outer]

    def scores(self, trunk: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """log10 probability of every gram's last byte, in ``UNIT``."""
        outside = {d: (outer, keys) for d, outer, _, keys in self.tops()}
        chance = None
        for d in sorted(self.levels):
            above = np.empty((3, len(self.levels[d].key)))
            outer, keys = outside[d]
            if len(outer):
                above[:, outer] = trunk[d - 1][1][:, np.searchsorted(trunk[d - 1][0], keys)]
            if d in self.parent:
                above[:, self.inner[d]] = chance[:, self.parent[d]]
            chance = self.levels[d].chances(above)
        one = chance[2][self.decision]
        return np.round(np.log10(np.maximum(np.where(self.one == 1, one, 1 - one), 1e-12)).sum(axis=1) / UNIT).astype(np.int64)


def branch_cuts(counts: DataFrame) -> DataFrame:
    """``counts`` with the ``branch`` of each gram and its ``cut``.

    A branch is a context of two bytes with all longer ones. One that holds too
    much for a task is split by the next byte, and so on; at most ``SPLITS``
    contexts of each length can be that large.
    """
    most = max(BRANCH_GRAMS, counts.count() // SPLITS)
    context = lambda d: F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * d) - 1))
    branch, cut = context(2), F.lit(2)
    for d in range(2, DEPTH):
        large = [r[0] for r in counts.groupBy(context(d).alias("context")).count().where(F.col("count") > most).collect()]
        if not large:
            break
        split = context(d).isin(large)
        branch, cut = F.when(split, context(d + 1)).otherwise(branch), F.when(split, d + 1).otherwise(cut)
    return counts.withColumns({"branch": branch, "cut": cut})


def gram_scores(counts: DataFrame) -> DataFrame:
    """``gram``, ``count`` and ``score``: log10 probability of its last byte after the others, in ``UNIT``.

    Each task weights whole branches of the tree. The trunk between them has few
    nodes, however many texts there are, and is weighted in between. A gram may
    have a count of 0: it is predicted by the deepest context that was seen, and
    changes nothing for others.
    """
    spark, task_grams = counts.sparkSession, TASK_GRAMS
    cut = branch_cuts(counts)
    placed = cut.repartition(partitions(spark), "branch").sortWithinPartitions("branch", "cut")

    def branches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Branches]]:
        """Whole branches, so many at once that their arrays stay small."""
        held: list[list[np.ndarray]] = []
        for batch in batches:
            columns = [batch.column(n).to_numpy() for n in ("gram", "count", "cut", "branch")]
            if held and sum(len(h[0]) for h in held) > task_grams:
                last = held[-1][3][-1], held[-1][2][-1]
                ahead = int(np.argmin(np.append((columns[3] == last[0]) & (columns[2] == last[1]), False)))
                held.append([c[:ahead] for c in columns])
                columns = [c[ahead:] for c in columns]
                if len(columns[0]):
                    gram, count, cut, _ = (np.concatenate(x) for x in zip(*held))
                    yield gram, count, Branches.of(gram, count, cut)
                    held = []
            if len(columns[0]):
                held.append(columns)
        if held:
            gram, count, cut, _ = (np.concatenate(x) for x in zip(*held))
            yield gram, count, Branches.of(gram, count, cut)

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, found in branches(batches):
            for d, outer, level, keys in found.tops():
                if not len(outer):
                    continue
                key, at = np.unique(keys, return_inverse=True)
                sums = [np.bincount(at, x[outer], len(key)) for x in (level.zeros, level.ones, level.both)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), d - 1, np.int32)), pa.array(key), *map(pa.array, sums)],
                                                 ["depth", "key", "zeros", "ones", "below"])

    given = (placed.mapInArrow(tops, "depth int, key bigint, zeros double, ones double, below double")
             .groupBy("depth", "key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas())
    levels: dict[int, Level] = {}
    for d in range(DEPTH - 1, -1, -1):
        rows = [given.loc[given.depth == d, c].to_numpy() for c in ("key", "zeros", "ones", "below")]
        if d + 1 in levels:
            below = levels[d + 1]
            rows = [np.append(a, b) for a, b in zip(rows, (below.parents(), below.zeros, below.ones, below.both))]
        if len(rows[0]):
            levels[d] = Level.of(*rows)[0]
    chances: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for d in sorted(levels):
        above = START if d == 0 else chances[d - 1][1][:, np.searchsorted(chances[d - 1][0], levels[d].parents())]
        chances[d] = levels[d].key, levels[d].chances(above)
    trunk = spark.sparkContext.broadcast(chances)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for gram, count, found in branches(batches):
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(count), pa.array(found.scores(trunk.value))], ["gram", "count", "score"])

    return placed.mapInArrow(score, "gram bigint, count bigint, score bigint")


def most_frequent(counts: DataFrame, most: int) -> Column:
    """Condition on ``count`` that holds for ``most`` rows at most, and for nearly as many if there are more."""
    size = F.floor(F.log2(F.col("count") + 1) * 64)
    total, least = 0, 1 << 20
    for row in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("size")).collect():
        total += row["n"]
        if total > most:
            break
        least = row["size"]
    return size >= least


@dataclass
class Lookup:
    """Values by code. Most codes are found at their place in ``table``, the others by search."""

    code: np.ndarray
    value: np.ndarray
    table: np.ndarray

    @staticmethod
    def place(code: np.ndarray) -> np.ndarray:
        return (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)

    @classmethod
    def of(cls, code: np.ndarray, value: np.ndarray, count: np.ndarray) -> Lookup:
        order = np.argsort(code)
        code, value, often = code[order], value[order], np.argsort(count[order], kind="stable")
        table = np.zeros(1 << 22, np.int32)
        table[cls.place(code[often])] = often               # the most frequent one comes last and stays
        return cls(code, value, table)

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each wanted code, 0 if it isn't there, and whether it is."""
        if not len(self.code):
            return np.zeros(len(wanted), self.value.dtype), np.zeros(len(wanted), bool)
        at = self.table[self.place(wanted)]
        there = self.code[at] == wanted
        missed = np.flatnonzero(~there)
        at[missed], there[missed] = _find(self.code, wanted[missed])
        return np.where(there, self.value[at], 0), there


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    into = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    taken = LOWER[data[np.repeat(start, size) + into]] if len(start) else np.zeros(0, np.uint8)
    at = np.append(0, np.cumsum(size)).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(at.tobytes()), pa.py_buffer(taken.tobytes())])


@dataclass
class Vocabulary:
    """The different lower-case words in one batch, and its texts in terms of them."""

    hashes: np.ndarray
    word: pa.Array
    count: np.ndarray
    parts: list[tuple[pa.RecordBatch, Words, np.ndarray]]      # rows, their words, which one each word is

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Vocabulary:
        found, parts, low = [], [], 0
        for part, words in word_chunks(batch, chunk_bytes=PART_BYTES):
            hashes, first, which, count = np.unique(words.hashes(lower=True), return_index=True, return_inverse=True, return_counts=True)
            found.append((hashes, count, _strings(words.data, words.start[first], words.end[first])))
            parts.append((part, words, (which + low).astype(np.int32)))
            low += len(hashes)
        hashes, count = (np.concatenate([f[i] for f in found]) for i in range(2))
        hashes, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        return cls(hashes, pa.concat_arrays([f[2] for f in found]).take(pa.array(first)),
                   np.bincount(which, count, len(hashes)).astype(np.int64), [(p, w, which[i]) for p, w, i in parts])


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (lower-case bytes) and its ``count`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = Vocabulary.of(batch)
                yield pa.RecordBatch.from_arrays([found.word, pa.array(found.count)], ["word", "count"])
        pa.default_memory_pool().release_unused()

    return docs.select("text").mapInArrow(count, "word binary, count bigint").groupBy("word").agg(F.sum("count").alias("count"))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)), at


def _codes(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of whole words stored one after the other, the same as inside texts."""
    return Words(data, at, at[:-1], at[1:], at[:0], at[:0]).hashes(lower=True)


def _sorted(code: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(code)
    return code[order], value[order]


def _find(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted code stands among the sorted ``codes``, and whether it does."""
    if not len(codes):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return at, codes[at] == wanted


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``docs`` (without ``text``) with ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words and one end per text. ``score`` is the log10
    probability that the context tree fitted to all texts of ``training`` gives
    the text, ``base_score`` that of smoothed counts of the same tokens. Null
    and empty texts consist of their end. Equal texts get equal scores. Without
    training texts every decision is even.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    texts = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    total = n_words + texts
    base = np.log10(total + 0.5 * (n_distinct + (texts > 0) + 1))
    end = (texts + 0.5) / (texts + n_words + 1)
    # Grams that only the scored texts have are counted 0 times.
    tables = Successive("grams")
    values = tables.put(gram_scores(tables.put(
        count_grams(training).unionByName(count_grams(docs, 0)).groupBy("gram").agg(F.sum("count").alias("count")))))

    often = most_frequent(values, FREQUENT_GRAMS)
    rare_values = values.where(~often).select("gram", "score").hint("merge")    # too large in memory to send to every task
    top = values.where(often).toArrow()
    lookup = Lookup.of(top.column("gram").to_numpy().astype(np.uint64), top.column("score").to_numpy(), top.column("count").to_numpy())
    least = max(1, -(-n_words // FREQUENT))
    top = counts.where(F.col("count") >= least).toArrow()
    known = spark.sparkContext.broadcast((lookup, _sorted(
        _codes(*_flat(top.column("word"))) if len(top) else np.zeros(0, np.uint64), top.column("count").to_numpy())))
    rest = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup, (code, count) = known.value
        row = TaskContext.get().partitionId() << 40
        for rows in (batch.slice(low, PART_ROWS) for batch in batches for low in range(0, len(batch), PART_ROWS)):
            found = Vocabulary.of(rows)
            at, hit = _find(code, found.hashes)
            logs = np.zeros(len(at))
            logs[hit] = np.log10(count[at[hit]] + 0.5)
            for part, words, which in found.parts:
                n, text = len(part), words.text
                rare = np.flatnonzero(~hit[which])
                owned = np.searchsorted(text[rare], np.arange(n + 1)).astype(np.int32)
                gram, first = grams(words)
                value, there = lookup.find(gram)
                sums = np.append(0, np.cumsum(value))[first]
                new = np.flatnonzero(~there)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_row"), pa.array(row + np.arange(n)), pa.array(np.diff(words.first) + 1),
                     pa.array(np.bincount(text, hit[which], n).astype(np.int64)), pa.array(np.bincount(text, logs[which], n)),
                     pa.array(np.diff(sums)), pa.ListArray.from_arrays(pa.array(owned), found.word.take(pa.array(which[rare]))),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(new, first).astype(np.int32)), pa.array(gram[new].astype(np.int64)))],
                    ["_row", "_key", "n_tokens", "_known", "_logs", "_score", "_rare", "_grams"])
                row += n
        pa.default_memory_pool().release_unused()

    given = docs.select(F.struct(*rest).alias("_row"), "text")
    kinds = given.select("_row").schema[0].dataType.simpleString()
    scored = stored(given.mapInArrow(score, f"_row {kinds}, _key bigint, n_tokens bigint, _known bigint, _logs double, "
                                            "_score bigint, _rare array<binary>, _grams array<bigint>"), "text-scores")
    looked_up = (scored.select("_key", F.explode("_rare").alias("word")).join(counts.where(F.col("count") < least).hint("merge"), "word", "left")
                 .groupBy("_key").agg(F.count("count").alias("_more"),
                                      F.sum(F.log10(F.coalesce("count", F.lit(0)) + F.lit(0.5))).alias("_rest")))
    other_grams = (scored.select("_key", F.explode("_grams").alias("gram")).join(rare_values, "gram")
                   .groupBy("_key").agg(F.sum("score").alias("_other")))
    more = lambda c: F.coalesce(F.col(c), F.lit(0))
    return scored.join(looked_up, "_key", "left").join(other_grams, "_key", "left").select(
        "_row.*", "n_tokens", (F.col("_known") + more("_more") + F.lit(int(texts > 0))).cast("bigint").alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (F.col("_logs") + more("_rest") + F.lit(float(np.log10(texts + 0.5))) - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        ((F.col("_score") + more("_other")) * F.lit(UNIT) + (F.col("n_tokens") - 1) * F.lit(float(np.log10(1 - end)))
         + F.lit(float(np.log10(end)))).alias("score"))


FOLDS, HELD = 5, 1


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of every document by a model that hasn't seen every fifth one."""
    docs = documents(spark, base).select("doc_id", "text")
    held = fold(F.col("doc_id"), FOLDS) == HELD
    return score_texts(docs.select("doc_id", held.alias("held_out"), "text"), docs.where(~held))
