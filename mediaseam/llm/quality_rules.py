"""Line-first cleaning of text, in Spark SQL functions only.

Every line is judged by itself: link menus and tables, boilerplate phrases,
runs of symbols, shouting, and short fragments without closing punctuation are
removed. A document that loses too much of its text that way is rejected, and
so is one that is very short or mostly repeats itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# Letters that aren't shouted: lower-case ones and those of scripts without case, but not the signs of Spanish ordinals.
QUIET = r"[\p{Ll}\p{Lo}&&[^ªº]]"
# Phrases of licence, consent and placeholder lines.
BOILERPLATE = ("licensed under", "all rights reserved", "terms of use", "terms of service", "privacy policy",
               "accept cookies", "enable javascript", "lorem ipsum", "subscribe to our")
CLOSING = tuple(".!?:;,)]\"'”’»…。！？")


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more, the first occurrence included.

    Each window becomes one integer, its hash above and its position below, so
    that after sorting equal windows are neighbours and still know their place.
    """
    def count(w: Column) -> Column:
        bits = F.coalesce(F.ceil(F.log2(F.size(w) + F.lit(1))).cast("int"), F.lit(1))
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return _bind(F.struct(w.alias("w"), low.alias("low"), F.lit((1 << 63) - 1).bitwiseXOR(low).alias("high")), windows)

    def windows(s: Column) -> Column:
        w = s["w"]
        keyed = F.transform(F.slice(w, F.lit(1), F.size(w) - 2), lambda x, i: (
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(s["high"]).bitwiseOR(i.cast("long"))))
        return _bind(F.struct(F.sort_array(keyed).alias("k"), s["low"].alias("low")), covered)

    def covered(s: Column) -> Column:
        k, low = s["k"], s["low"]
        # Equal hashes differ in their low bits only; beyond either end get() is null, which is no match.
        twice = F.filter(k, lambda x, i: (x.bitwiseXOR(F.get(k, i + 1)) <= low) | (x.bitwiseXOR(F.get(k, i - 1)) <= low))
        places = F.transform(twice, lambda x: x.bitwiseAND(low))
        return F.size(F.array_distinct(F.flatten(F.transform(places, lambda p: F.array(p, p + 1, p + 2)))))

    return F.when(F.size(tokens) < 3, F.lit(0)).otherwise(_bind(tokens, count)).cast("long")


def line_passes(line: Column, min_words: int = 4, max_cells: int = 3, max_symbols: float = 0.1) -> Column:
    """Whether a line with at least one word reads as prose."""
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))
    menu = F.size(F.split(line, r"\|")) > max_cells
    shouting = (F.length(line) > 20) & ~line.rlike(QUIET)
    fragment = ~F.right(F.rtrim(line), F.lit(1)).isin(*CLOSING) & (F.size(F.split(F.trim(line), SPACE)) < min_words)
    boilerplate = _bind(F.lower(line), lambda low: reduce(or_, [F.contains(low, F.lit(p)) for p in BOILERPLATE]))
    return ~(shouting | menu | (symbols > F.length(line) * max_symbols) | fragment | boilerplate)


def clean_lines(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated: float = 0.5,
                min_left: float = 0.5) -> DataFrame:
    """Documents with their cleaned text and the verdict on them.

    Adds a struct ``quality``: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (equal to an earlier line), ``n_repeat_words``,
    ``base_failed`` (fewer than ``min_words`` words, or over ``max_repeated``
    of them in repeated three-word windows), ``clean_text`` (the lines that
    pass, in order), ``left`` (share of the characters of lines with words that
    pass) and ``kept`` (not ``base_failed`` and ``left`` at least ``min_left``).
    Null and empty texts have no words and are rejected. Every row is judged by
    its own text, so repeated rows get equal verdicts. Other columns stay as
    they are; a column named ``quality`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def counted(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"),
                        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def judged(lines: Column) -> Column:
        good = F.filter(lines, lambda line: line_passes(line))
        return F.struct((F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                        F.length(F.array_join(lines, "")).alias("all_chars"), F.array_join(good, "\n").alias("clean_text"),
                        F.length(F.array_join(good, "")).alias("good_chars"))

    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def verdict(s: Column) -> Column:
        w, t = s["w"], s["t"]
        failed = (w["n_words"] < min_words) | (w["n_repeat_words"] > w["n_words"] * max_repeated)
        left = F.coalesce(F.try_divide(t["good_chars"], t["all_chars"]), F.lit(0.0))
        return F.struct(w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), s["n_symbols"].alias("n_symbols"),
                        t["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
                        failed.alias("base_failed"), t["clean_text"].alias("clean_text"), left.alias("left"),
                        (~failed & (left >= min_left)).alias("kept"))

    symbols = (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long")
    return docs.withColumn("quality", _bind(
        F.struct(_bind(words(body), counted).alias("w"), _bind(lines, judged).alias("t"), symbols.alias("n_symbols")), verdict))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document, without the cleaned text."""
    q = F.col("quality")
    return clean_lines(documents(spark, base).select("doc_id", "text")).select(
        "doc_id", *[q[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                            "base_failed", "kept", "left")])
