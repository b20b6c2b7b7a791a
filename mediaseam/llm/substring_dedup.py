"""Removal of passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

All texts serve as reference, cut into blocks by what they contain: every window
of ``WINDOW`` words belongs to its anchor, the smallest hash of ``SEED``
consecutive words in it, and a block indexes the anchors of one hash range. A
text is factored against all blocks: the longest stretch around an anchor whose
windows share it is looked up whole and, if it also starts earlier, becomes a
factor. Where factors end, an anchor is known but its stretch is not; only there
the windows are looked up one by one. Factors are at least one window long, so
they are the duplicate spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, partitions, stored
from mediaseam.llm.words import _WORD_BASE, RunningHash, Words, mix, word_chunks

WINDOW = 20
SEED = 8
# A place in the corpus: the text's id, a few bits of its content for repeated ids, the first word.
PLACE = np.dtype([("id", "<i8"), ("twin", "<i2"), ("at", "<i4")])
FOUND, OPEN = 0, 1


def anchored(words: Words, window: int, seed: int) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: first and last window, anchor and content hashes."""
    hashes = words.hashes()
    start, _ = words.windows(hashes, window)
    if not len(start):
        return start, start, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    run = RunningHash(hashes, _WORD_BASE)
    at = np.arange(len(hashes) - seed + 1)
    seeds = mix(run.between(at, at + seed), 1)
    least, where = seeds[start], np.zeros(len(start), np.int64)
    for k in range(1, window - seed + 1):
        other = seeds[start + k]
        less = other < least
        least = np.where(less, other, least)
        where[less] = k
    anchor = start + where
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(start) != 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    content = run.between(start[first], start[last] + window) + (where[first] * window + last - first).astype(np.uint64)
    return start[first], start[last], least[first], mix(content, 2)


def repeats(code: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which entries have an equal code at an earlier place; the same place twice is no repeat."""
    order = np.lexsort((place["at"], place["twin"], place["id"], code))
    code, place = code[order], place[order]
    new = np.ones(len(code), bool)
    new[1:] = code[1:] != code[:-1]
    leader = place[np.maximum.accumulate(np.where(new, np.arange(len(code)), 0))]
    out = np.empty(len(code), bool)
    out[order] = leader != place
    return out


def joined(place: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans of the same text that touch or overlap become one."""
    order = np.lexsort((place["at"], place["twin"], place["id"]))
    place, end = place[order], end[order].astype(np.int64)
    if not len(place):
        return place, end
    new = np.ones(len(place), bool)
    new[1:] = (place["id"][1:] != place["id"][:-1]) | (place["twin"][1:] != place["twin"][:-1])
    text = np.cumsum(new) - 1
    reach = np.maximum.accumulate(end + (text << 32)) - (text << 32)
    new[1:] |= place["at"][1:] > reach[:-1]
    first = np.flatnonzero(new)
    return place[first], reach[np.append(first[1:], len(place)) - 1]


def _places(part: pa.RecordBatch, words: Words, at: np.ndarray) -> np.ndarray:
    text = words.text[at]
    out = np.empty(len(at), PLACE)
    out["id"] = part.column("_id").to_numpy()[text]
    out["twin"] = part.column("_twin").to_numpy()[text]
    out["at"] = at - words.first[text]
    return out


SPAN = "_id bigint, _twin smallint, _start int, _end int, _state tinyint"


def _spans(place: np.ndarray, end: np.ndarray, state: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(np.ascontiguousarray(place[n])) for n in ("id", "twin", "at")]
        + [pa.array(end.astype(np.int32)), pa.array(np.full(len(end), state, np.int8))],
        ["_id", "_twin", "_start", "_end", "_state"])


ENTRY = "block int, code binary, anchor binary, place binary, more binary, found binary, found_end binary"


def _entries(code, anchor, place, more, found, found_end, blocks: int) -> Iterator[pa.RecordBatch]:
    """Index entries packed per block; spans already found travel with the first block."""
    block = (anchor >> np.uint64(32)) % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    cut = np.searchsorted(block[order], np.arange(blocks + 1))
    rows = {k: [] for k in ("block", "code", "anchor", "place", "more", "found", "found_end")}
    low = (anchor & np.uint64(0xFFFFFFFF)).astype("<u4")
    for b in range(blocks):
        mine = order[cut[b]:cut[b + 1]]
        if len(mine) or (not b and len(found)):
            for name, value in zip(rows, (b, code[mine], low[mine], place[mine], more[mine], found[:0] if b else found,
                                          found_end[:0] if b else found_end)):
                rows[name].append(value if name == "block" else value.tobytes())
    yield pa.RecordBatch.from_arrays([pa.array(rows["block"], pa.int32())] + [pa.array(v, pa.binary()) for k, v in rows.items()
                                                                             if k != "block"], list(rows))


def _look_up(entries: DataFrame, window: int, stretches: bool) -> DataFrame:
    """Spans whose code has an earlier place; of stretches also those that may match in part."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"code": "<u8", "anchor": "<u4", "place": PLACE, "more": "<u1", "found": PLACE, "found_end": "<i4"}
        parts, blocks = {k: [] for k in kinds}, []
        for batch in batches:
            for i, b in enumerate(batch.column("block").to_pylist()):
                for name, kind in kinds.items():
                    parts[name].append(np.frombuffer(batch.column(name)[i].as_buffer(), kind))
                blocks.append(np.full(len(parts["code"][-1]), b, np.uint64))
        if not blocks:
            return
        code, anchor, place, more, found, found_end = (np.concatenate(parts.pop(k)) for k in kinds)
        anchor = (np.concatenate(blocks) << np.uint64(32)) + anchor
        again = repeats(code, place)
        end = place["at"] + more.astype(np.int64) + window
        yield _spans(*joined(np.concatenate([found, place[again]]), np.concatenate([found_end, end[again]])), FOUND)
        if stretches:
            code, anchor, place, end = (x[~again] for x in (code, anchor, place, end))
            order = np.lexsort((code, anchor))
            other = (anchor[order][1:] == anchor[order][:-1]) & (code[order][1:] != code[order][:-1])
            # An anchor with two contents: every stretch of it is open.
            group = np.cumsum(np.append(0, anchor[order][1:] != anchor[order][:-1])) if len(order) else order
            mixed = np.zeros(group[-1] + 1 if len(group) else 0, bool)
            mixed[group[1:][other]] = True
            loose = order[mixed[group]] if len(order) else order
            yield _spans(place[loose], end[loose], OPEN)

    return (entries.repartition(partitions(entries.sparkSession), "block").mapInArrow(search, SPAN))


def _gathered(spans: DataFrame, name: str) -> DataFrame:
    return spans.groupBy("_id", "_twin").agg(F.collect_list(F.struct("_start", "_end")).alias(name))


def remove_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``docs`` with a struct ``repeats``: ``n_words``, ``n_removed``, ``spans`` and ``kept_text``.

    A word is removed if a window of ``window`` words that covers it also starts
    earlier: in a text with a smaller ``doc_id`` or before in the same text.
    ``spans`` are the removed stretches in words, the end excluded; ``kept_text``
    joins the other words by one space. Null and short texts lose nothing; a
    null ``doc_id`` comes first. Rows that repeat both id and text count as one
    text and are treated alike. Windows are compared by 64-bit hashes. Other
    columns stay; one named ``repeats`` is replaced.
    """
    spark = docs.sparkSession
    blocks = 4 * partitions(spark)
    docs = docs.drop("repeats")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), text.alias("_text"),
                        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("_id"),
                        F.xxhash64(text).bitwiseAND(F.lit(0x7FFF)).cast("smallint").alias("_twin"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part, words in word_chunks(batch, "_text"):
                first, last, anchor, code = anchored(words, window, seed)
                rows.append((code, anchor, _places(part, words, first), (last - first).astype("<u1")))
            code, anchor, place, more = (np.concatenate(x) for x in zip(*rows)) if rows else [np.zeros(0, PLACE)] * 4
            if len(code):
                # Of equal stretches in this batch only the first needs looking up.
                again = repeats(code, place)
                found = joined(place[again], (place["at"] + more.astype(np.int32) + window)[again])
                yield from _entries(code[~again], anchor[~again], place[~again], more[~again], found[0],
                                    found[1].astype("<i4"), blocks)

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_chunks(batch, "_text"):
                spans = part.column("_open")
                owner = np.repeat(np.arange(len(part)), np.asarray(pa.compute.list_value_length(spans)))
                start, end = (np.asarray(f) for f in spans.flatten().flatten())
                count = end - window - start + 1
                at = (np.repeat(words.first[owner] + start, count)
                      + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
                code = mix(RunningHash(words.hashes(), _WORD_BASE).between(at, at + window), 3)
                place = _places(part, words, at)
                again = repeats(code, place)
                found = joined(place[again], place["at"][again] + window)
                yield from _entries(code[~again], code[~again], place[~again], np.zeros((~again).sum(), "<u1"), found[0],
                                    found[1].astype("<i4"), blocks)

    narrow = keyed.select("_text", "_id", "_twin")
    looked_up = stored(_look_up(narrow.mapInArrow(index, ENTRY), window, True), "repeated-stretches")
    loose = _gathered(looked_up.where(F.col("_state") == OPEN), "_open")
    windows = _look_up(narrow.join(loose, ["_id", "_twin"]).mapInArrow(open_windows, ENTRY), window, False)
    spans = _gathered(looked_up.where(F.col("_state") == FOUND).unionByName(windows), "_spans")

    kinds = keyed.select("_row").schema[0].dataType.simpleString()
    result = "struct<n_words: bigint, n_removed: bigint, spans: array<struct<start: int, end: int>>, kept_text: string>"
    return (keyed.join(spans, ["_id", "_twin"], "left").select("_row", "_text", "_spans")
            .mapInArrow(_remove, f"_row {kinds}, repeats {result}").select("_row.*", "repeats"))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        for part, words in word_chunks(batch, "_text"):
            n, given = len(part), part.column("_spans")
            owner = np.repeat(np.arange(n), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(given), 0)))
            place = np.zeros(len(owner), PLACE)
            start, end = (np.asarray(f) for f in given.flatten().flatten())
            place["id"], place["at"] = owner, start
            place, end = joined(place, end)
            owner, start = place["id"], place["at"]
            gone = np.zeros(len(words.start) + 1, np.int32)
            np.add.at(gone, words.first[owner] + start, 1)
            np.add.at(gone, words.first[owner] + end, -1)
            kept = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
            # Bytes of the kept words, each but a text's last with the blank behind it.
            data, change = words.data.copy(), np.zeros(len(words.data) + 2, np.int32)
            more = np.append(words.text[kept][1:] == words.text[kept][:-1], False)[:len(kept)]
            data[words.end[kept[more]]] = 0x20
            change[words.start[kept]] += 1
            np.add.at(change, words.end[kept] + more, -1)
            mask = np.cumsum(change[:-2]) > 0
            at = np.append(0, np.cumsum(mask))[words.text_at]
            texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(at.astype(np.int64).tobytes()),
                                                     pa.py_buffer(data[mask].tobytes())).cast(pa.string())
            size, left = np.diff(words.first), np.bincount(words.text[kept], minlength=n)
            pairs = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], fields=list(span))
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pairs)
            columns = [pa.array(size), pa.array(size - left), spans, texts]
            names = ["n_words", "n_removed", "spans", "kept_text"]
            yield pa.RecordBatch.from_arrays([part.column("_row"), pa.StructArray.from_arrays(columns, names)], ["_row", "repeats"])


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document, how many of them repeat earlier passages, and a digest of the rest."""
    return remove_repeats(documents(spark, base).select("doc_id", "text")).select(
        "doc_id", "repeats.n_words", "repeats.n_removed", F.sha2(F.col("repeats.kept_text"), 256).alias("kept_sha256"))
