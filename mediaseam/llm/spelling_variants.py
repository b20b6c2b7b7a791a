"""Groups of words that differ by one typing error, compared block against block.

Words stand as rows of padded code-point matrices, once from their start and once
from their end. Comparing two rows gives the lengths of their common prefix and
common suffix; two words are one edit apart exactly if these reach the longer
length less one.

Which blocks have to be compared follows from the same fact. Cut the shorter word
into ``PARTS`` parts: one edit touches one of them, so all letters before and
behind that part agree. Words are dealt to blocks by those letters, and a block
that holds more than ``TILE`` words is compared tile against tile.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, partitions, stored

LETTERS = "A-Za-zÀ-ÿ"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE = 10
DROP_EVERY = 31
PARTS = 3
TILE = 2000
# Letters compared at once, and words counted by a task before it passes them on.
CELLS = 1 << 22
HELD_WORDS = 1 << 20


def dropped_letter(word: str, prefix: int, every: int) -> str:
    """``word``, without one letter where its hash, continued from ``prefix``, is a multiple of ``every``."""
    h = zlib.crc32(word.encode(), prefix)
    return word if h % every else word[:h % len(word)] + word[h % len(word) + 1:]


def count_words(docs: DataFrame, drop_every: int | None = None, min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for runs of letters, A to Z in lower case, found ``min_count`` times or more in whole texts.

    With ``drop_every``, about one in that many pairs of a document and a word
    loses a letter first, which adds misspellings of known origin. Null texts have no
    words; a null ``doc_id`` hashes as empty text. A text of any length is read
    match by match, and each task counts its words before they are shuffled.
    """
    run = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for key, text in zip(batch.column(0), batch.column(1)):
                lower = (text.as_py() or "").encode().lower().decode()  # of bytes, only A to Z change
                words = Counter(map(re.Match.group, run.finditer(lower)))
                if drop_every:
                    prefix = zlib.crc32(f"{key.as_py() or ''}:".encode())
                    for word, n in words.items():
                        found[dropped_letter(word, prefix, drop_every)] += n
                else:
                    found.update(words)
                if len(found) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return (docs.select(F.col("doc_id").cast("string"), "text").mapInArrow(count, "word string, n bigint")
            .where(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def blocks(words: DataFrame, parts: int) -> DataFrame:
    """``length, part, block, word, n``: every block a word belongs to.

    ``length`` is that of the shorter words in the block, which also holds words
    of one letter more. ``block`` hashes the letters outside of the part.
    """
    length, part = F.col("length"), F.col("part")
    start, end = F.floor(length * part / parts).cast("int"), F.floor(length * (part + 1) / parts).cast("int")
    size = F.length("word")
    return (words.withColumn("length", F.explode(F.array(size, size - 1)))
            .withColumn("part", F.explode(F.array(*map(F.lit, range(parts)))))
            .select("length", "part", F.xxhash64(F.substring("word", F.lit(1), start),
                                                 F.substring("word", size - length + end + 1, length - end)).alias("block"),
                    "word", "n"))


def tiles(placed: DataFrame, tile: int) -> DataFrame:
    """``placed`` without blocks of one word; ``left`` and ``right`` number the two tiles that meet.

    A word of a large block goes to every pair of tiles that holds its own.
    """
    key = ["length", "part", "block"]
    sizes = placed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    own, number = F.pmod(F.xxhash64("word", F.lit(3)), F.col("number")).cast("int"), F.ceil(F.col("size") / tile).cast("int")
    return (placed.join(sizes, key).withColumn("number", number).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("number") - 1)))
            .select(*key, F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "word", "n"))


def agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of leading columns in which each row of ``a`` equals its row of ``b``."""
    differs = np.ones((len(a), a.shape[1] + 1), bool)
    np.not_equal(a, b, out=differs[:, :-1])
    return differs.argmax(axis=1)


def single_edits(words: list[str], group: np.ndarray, own: np.ndarray, meets: np.ndarray,
                 length: int, part: int, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group that are one edit apart and haven't met in an earlier part.

    ``group`` is ascending. Of two different tiles (``meets``) only words of
    different ones (``own``) are compared; the rest meets elsewhere.
    """
    matrix = lambda given: np.array(given, f"<U{length + 1}").view(np.uint32).reshape(len(given), length + 1)
    ahead, behind = matrix(words), matrix([w[::-1] for w in words])
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = length * part // parts
    found = []
    step = 1
    while len(at := np.flatnonzero(group[step:] == group[:-step])):
        at = at[(~meets[at] | (own[at] != own[at + step])) & (np.minimum(size[at], size[at + step]) == length)]
        for low in range(0, len(at), max(1, CELLS // (length + 1))):
            i = at[low:low + max(1, CELLS // (length + 1))]
            j = i + step
            prefix, suffix = agreeing(ahead[i], ahead[j]), agreeing(behind[i], behind[j])
            near = prefix + suffix >= np.maximum(size[i], size[j]) - 1
            if part:
                near &= suffix < length - start
            found.append((i[near], j[near]))
        step += 1
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2


NEAR = "word string, n_near bigint, best struct<less: bigint, word: string>"


def compare_blocks(parts: int):
    """Task that reads whole blocks in order and passes on each word's near words, counted, with the most frequent."""
    def near_words(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = [rows[k].to_numpy() for k in ("length", "part", "block", "left", "right", "own", "n")]
        new = np.ones(len(rows), bool)
        new[1:] = np.any([c[1:] != c[:-1] for c in columns[:5]], axis=0)
        length, part, _, left, right, own, n = columns
        group, words = np.cumsum(new), rows["word"].to_pylist()
        cuts = np.flatnonzero(np.append(True, (length[1:] != length[:-1]) | (part[1:] != part[:-1])))
        for low, high in zip(cuts, [*cuts[1:], len(rows)]):
            i, j = single_edits(words[low:high], group[low:high], own[low:high], (left != right)[low:high],
                                int(length[low]), int(part[low]), parts)
            one, other = np.append(i, j) + low, np.append(j, i) + low
            # The most frequent first, ties by code point.
            by_word = sorted(range(len(other)), key=lambda k: (one[k], -n[other[k]], words[other[k]]))
            one, other = one[by_word], other[by_word]
            first = np.flatnonzero(np.append(True, one[1:] != one[:-1])[:len(one)])
            best = pa.StructArray.from_arrays([pa.array(-n[other[first]]), pa.array([words[k] for k in other[first]], pa.string())],
                                              ["less", "word"])
            yield pa.RecordBatch.from_arrays([pa.array([words[k] for k in one[first]], pa.string()),
                                              pa.array(np.diff(np.append(first, len(one)))), best], ["word", "n_near", "best"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            last = [batch.column(k)[len(batch) - 1] for k in range(5)] if len(batch) else []
            whole = len(batch)
            while whole and all(batch.column(k)[whole - 1] == x for k, x in enumerate(last)):
                whole -= 1
            if whole:  # all blocks but the last are complete
                yield from near_words(pa.Table.from_batches([*held, batch.slice(0, whole)]))
                held = []
            held.append(batch.slice(whole))
        if held:
            yield from near_words(pa.Table.from_batches(held))

    return compare


def spelling_variants(words: DataFrame, dominance: float = DOMINANCE, parts: int = PARTS, tile: int = TILE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for distinct ``word, n``.

    ``n_near`` counts the words one inserted, deleted or replaced code point away.
    ``form`` is the most frequent of them (ties: first in code-point order) if it
    is at least ``dominance`` times as frequent as the word, else null. ``root`` is
    where the forms lead to, the word itself if there is none. Null and empty
    words are left out; words of any length and script are compared whole.
    """
    if dominance <= 1 or parts < 1:
        raise ValueError("dominance must exceed 1, so that forms lead somewhere, and parts must be 1 or more")
    words = words.where(F.length("word") > 0).select("word", "n")
    met = tiles(blocks(words, parts), tile)
    order = ["length", "part", "block", "left", "right"]
    near = (met.repartition(partitions(words.sparkSession), *order).sortWithinPartitions(*order)
            .mapInArrow(compare_blocks(parts), NEAR)
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
    form_n = -F.col("best.less")
    formed = form_n >= dominance * F.col("n")
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, form_n).alias("form_n")), "spelling-variants")
    most = known.agg(F.max("n")).first()[0] or 1
    # Every form is so much more frequent that a chain is short; each step doubles what is followed of it.
    longest = max(1, math.floor(math.log(most, dominance)) + 1)
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Words of all documents, some with a letter dropped, with their near words and likely correct forms."""
    return spelling_variants(stored(count_words(documents(spark, base), DROP_EVERY), "words"))
