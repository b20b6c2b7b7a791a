"""Removal of long byte strings that occur more than once, by sorting suffixes.

Every window of ``WINDOW`` bytes is the head of a suffix, and a window that
occurs twice has a neighbour with an equal head once the suffixes are sorted.
The suffixes are compared token by token, in the order of the tokens'
fingerprints: Spark samples splitters and deals the suffixes to ranges, each
range is sorted by itself, one token at a time and only among the ties of the
token before, and what touches a range's edge is compared across the boundary.

Neighbouring windows mostly repeat together, so they are sorted together first.
A window's anchor is the least fingerprint of ``SEED`` bytes in it; the windows
of one text with the same anchor, up to ``BAND`` of them, form a piece. Its first
token is what all its windows share, its second the whole piece. Two equal tokens
settle the piece; one equal token leaves it open, and only its windows are
sorted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, partitions, stored
from mediaseam.llm.words import _BYTE_BASE, _CODES, CHUNK_BYTES, RunningHash, mix, text_buffer

WINDOW = 400
SEED = 32
BAND = 96

# A suffix: two tokens, its text, where its first window starts, and its number of windows.
SUFFIX = "token bigint, code bigint, text_key bigint, at int, n int"
NAMES = ("token", "code", "text_key", "at", "n")


def byte_parts(data: np.ndarray, text_at: np.ndarray, overlap: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First text, first byte, bytes and text boundaries of parts of about ``CHUNK_BYTES``.

    Parts hold whole texts. A longer text comes in several parts that overlap,
    so that every window lies in one of them.
    """
    low = 0
    while low < len(text_at) - 1:
        high = max(low + 1, int(np.searchsorted(text_at, text_at[low] + CHUNK_BYTES, "right")) - 1)
        start, end = int(text_at[low]), int(text_at[high])
        while True:
            stop = min(end, start + 2 * CHUNK_BYTES)
            yield low, start, data[start:stop], np.clip(text_at[low:high + 1], start, stop) - start
            if stop == end:
                break
            start = stop - overlap
        low = high


def least_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """Smallest of each ``reach`` consecutive values, from running minima of blocks in both directions."""
    blocks = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:len(values) - reach + 1], behind[reach - 1:len(values)])


def find_pieces(data: np.ndarray, text_at: np.ndarray, window: int, seed: int, band: int) -> tuple[np.ndarray, ...]:
    """Both tokens, first window and number of windows of every piece in some texts."""
    if len(data) < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    run = RunningHash(_CODES[data], _BYTE_BASE)
    at = np.arange(len(data) - seed + 1)
    # Half of each number is a fingerprint, the other half its place: of equal fingerprints the first wins.
    ranked = (mix(run.between(at, at + seed), 1) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    anchor = (least_in_reach(ranked, window - seed + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.arange(len(anchor)) + window <= np.repeat(text_at[1:], np.diff(text_at))[:len(anchor)])
    anchor = anchor[start]
    step = (anchor - start) // band
    new = np.ones(len(start), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (step[1:] != step[:-1]) | (np.diff(start) != 1)
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(start)))
    anchor, step, start = anchor[first], step[first], start[first]
    # All windows of a step reach from its last start to its first end.
    shared = run.between(anchor - step * band, anchor - (step + 1) * band + 1 + window)
    whole = run.between(start, start + n - 1 + window)
    return mix(shared + step.astype(np.uint64), 2), mix(mix(whole, 3) + (anchor - start).astype(np.uint64), 4), start, n


def sort_suffixes(keys: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Order by several keys, and for each key which rows differ from the row before in it or an earlier one.

    One key at a time: a key is only looked at where all earlier ones tie.
    """
    order = np.argsort(keys[0], kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[0][order][1:] != keys[0][order][:-1]
    breaks = [new]
    for key in keys[1:]:
        new = breaks[-1].copy()
        tied = np.flatnonzero(~new | np.append(~new[1:], False)) if len(new) else order
        group = np.cumsum(new)[tied]
        order[tied] = order[tied][np.lexsort((key[order[tied]], group))]
        value = key[order[tied]]
        new[tied[1:]] |= value[1:] != value[:-1]
        breaks.append(new)
    return order, breaks


def in_group(new: np.ndarray, flag: np.ndarray) -> np.ndarray:
    """Whether any row of each row's group has ``flag``; ``new`` marks where groups begin."""
    return np.logical_or.reduceat(flag, np.flatnonzero(new))[np.cumsum(new) - 1] if len(new) else flag


def compare(rows: dict[str, np.ndarray], again: np.ndarray) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Sorted suffixes without repeated places, and what their neighbours say.

    ``again``: both tokens occur elsewhere; ``open``: the first token also occurs
    with another second one; ``lead``: first of the suffixes equal in both.
    """
    order, (token, code, text, place) = sort_suffixes([rows[k] for k in ("token", "code", "text_key", "at")])
    again = in_group(place, again[order])[place] if len(order) else again
    rows = {k: v[order][place] for k, v in rows.items()}
    token, code = token[place], code[place]
    more = np.append(~code[1:], False)[:len(code)]
    return rows, {"again": in_group(code, again | more), "open": in_group(token, code & ~token), "lead": code,
                  "edge": (np.cumsum(token) == 1) | (np.cumsum(token) == token.sum())}


def table(rows: dict[str, np.ndarray], flags: dict[str, np.ndarray], keep: np.ndarray) -> pa.RecordBatch:
    kinds = (np.int64, np.int64, np.int64, np.int32, np.int32)
    columns = [pa.array(rows[n][keep].astype(k)) for n, k in zip(NAMES, kinds)] + [pa.array(f[keep]) for f in flags.values()]
    return pa.RecordBatch.from_arrays(columns, [*NAMES, *flags])


def repeated_suffixes(suffixes: DataFrame) -> DataFrame:
    """The ``suffixes`` with ``again`` or ``open``, as ``compare`` tells them over the whole table.

    ``suffixes`` may have been compared in part: ``again`` says so.
    """
    def sort_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if received := list(batches):
            given = pa.Table.from_batches(received)
            rows, flags = compare({n: given[n].to_numpy() for n in NAMES}, given["again"].to_numpy())
            yield table(rows, flags, flags["again"] | flags["open"] | flags["edge"])

    flagged = f"{SUFFIX}, again boolean, open boolean, lead boolean, edge boolean"
    ranges = suffixes.repartitionByRange(partitions(suffixes.sparkSession), "token", "code", "text_key", "at")
    told = stored(ranges.mapInArrow(sort_range, flagged), "compared-suffixes")
    # A group at the edge of a range may go on in the next: those few are compared once more.
    edge = told.where("edge")
    codes = edge.groupBy("token", "code").agg(
        ((F.count(F.lit(1)) > 1) | F.bool_or("again")).alias("again"), F.min(F.struct("text_key", "at")).alias("least"))
    tokens = codes.groupBy("token").agg((F.count(F.lit(1)) > 1).alias("open"))
    across = (edge.drop("again", "open", "lead").join(codes, ["token", "code"]).join(tokens, "token")
              .withColumn("lead", F.struct("text_key", "at") == F.col("least")))
    columns = [*NAMES, "again", "open", "lead"]
    return told.where("not edge").select(*columns).unionByName(across.select(*columns))


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, seed: int = SEED, band: int = BAND) -> DataFrame:
    """``docs`` with a struct ``repeated``: ``n_bytes``, ``n_removed``, ``spans`` and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if a string of ``window`` bytes that
    covers it also starts elsewhere, in any text or in the same; all copies go.
    ``spans`` are the removed stretches, the end excluded. Null texts are empty,
    and texts under ``window`` bytes lose nothing. Rows that repeat both
    ``doc_id`` and text count as one text and are treated alike. Texts of any
    length are handled in parts. Strings are compared by 64-bit fingerprints.
    Other columns stay; one named ``repeated`` is replaced.
    """
    if not 0 < seed <= window or not 0 < band <= window:
        raise ValueError("seed and band lie between 1 and the window")
    docs = docs.drop("repeated")
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", text).alias("text_key"))

    def batch_suffixes(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        """Suffixes of one batch; of equal ones only the first is compared further."""
        if parts:
            rows = {n: np.concatenate(p) for n, p in zip(NAMES, zip(*parts))}
            rows, flags = compare({n: r.astype(np.int64) if r.dtype != np.uint64 else r.view(np.int64)
                                   for n, r in rows.items()}, np.zeros(len(rows["at"]), bool))
            yield table(rows, {"again": flags["again"], "lead": flags["lead"]}, np.ones(len(rows["at"]), bool))

    def texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return *text_buffer(batch.column("row").field("text")), batch.column("text_key").to_numpy()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_at, key = texts(batch)
            parts = []
            for low, start, part, part_at in byte_parts(data, text_at, window - 1):
                token, code, first, n = find_pieces(part, part_at, window, seed, band)
                text = low + np.searchsorted(part_at, first, "right") - 1
                parts.append((token, code, key[text], first + start - text_at[text], n))
            yield from batch_suffixes(parts)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_at, key = texts(batch)
            spans = batch.column("pieces")
            owner = np.repeat(np.arange(len(batch)), np.asarray(pa.compute.list_value_length(spans)))
            first, n = (np.asarray(f).astype(np.int64) for f in spans.flatten().flatten())
            text = np.repeat(owner, n)
            at = np.repeat(text_at[owner] + first - np.cumsum(n) + n, n) + np.arange(n.sum())
            parts = []
            for low, start, part, part_at in byte_parts(data, text_at, window - 1):
                mine = (text >= low) & (text < low + len(part_at) - 1) & (at >= start) & (at + window <= start + len(part))
                here = at[mine] - start
                token = mix(RunningHash(_CODES[part], _BYTE_BASE).between(here, here + window), 5)
                parts.append((token, np.zeros(len(here), np.int64), key[text[mine]], at[mine] - text_at[text[mine]],
                              np.ones(len(here), np.int64)))
            yield from batch_suffixes(parts)

    partly = f"{SUFFIX}, again boolean, lead boolean"
    first = stored(keyed.mapInArrow(pieces, partly), "suffix-pieces")
    told = repeated_suffixes(first.where("lead").drop("lead"))
    loose = (told.where("open and (lead or not again)").groupBy("text_key")
             .agg(F.collect_list(F.struct("at", "n")).alias("pieces")))
    second = stored(keyed.join(loose, "text_key").select("row", "text_key", "pieces").mapInArrow(windows, partly), "suffix-windows")
    single = repeated_suffixes(second.where("lead").drop("lead"))
    found = [x.where("again").select("text_key", "at", "n") for x in (first, told, second, single)]
    spans = (found[0].union(found[1]).union(found[2]).union(found[3])
             .groupBy("text_key").agg(F.collect_list(F.struct("at", "n")).alias("found")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, text_at, _ = texts(batch)
            given = batch.column("found")
            owner = np.repeat(np.arange(len(batch)), np.asarray(pa.compute.fill_null(pa.compute.list_value_length(given), 0)))
            at, n = (np.asarray(f).astype(np.int64) for f in given.flatten().flatten())
            start = text_at[owner] + at
            start, end = joined_spans(start, start + n - 1 + window, text_at)
            owner = np.searchsorted(text_at, start, "right") - 1
            edges = np.zeros(len(data) + 1, np.int8)
            edges[start] += 1
            np.subtract.at(edges, end, 1)
            kept = np.cumsum(edges[:-1], dtype=np.int8) == 0
            gone = np.bincount(owner, end - start, len(batch)).astype(np.int64)
            size = np.diff(text_at)
            kept_at = np.append(0, np.cumsum(size - gone))
            bounds = [pa.array((x - text_at[owner]).astype(np.int32)) for x in (start, end)]
            columns = [pa.array(size), pa.array(gone),
                       pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()),
                                                pa.StructArray.from_arrays(bounds, ["start", "end"])),
                       pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [
                           None, pa.py_buffer(kept_at.tobytes()), pa.py_buffer(data[kept].tobytes())]).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.StructArray.from_arrays(
                columns, ["n_bytes", "n_removed", "spans", "kept"])], ["row", "repeated"])

    kinds = keyed.select("row").schema[0].dataType.simpleString()
    result = "struct<n_bytes: bigint, n_removed: bigint, spans: array<struct<start: int, end: int>>, kept: binary>"
    return (keyed.join(spans, "text_key", "left").select("row", "text_key", "found")
            .mapInArrow(remove, f"row {kinds}, repeated {result}").select("row.*", "repeated"))


def joined_spans(start: np.ndarray, end: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that touch or overlap inside one text become one."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], end[order]
    if not len(start):
        return start, end
    reach = np.maximum.accumulate(end)
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] > reach[:-1]) | np.isin(start[1:], text_at) & (start[1:] >= reach[:-1])
    first = np.flatnonzero(new)
    return start[first], reach[np.append(first[1:], len(start)) - 1]


def document_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes of every document, how many of them repeat elsewhere, and a digest of the rest."""
    found = remove_repeated_bytes(documents(spark, base).select("doc_id", "text"))
    return found.select("doc_id", "repeated.n_bytes", "repeated.n_removed", F.size("repeated.spans").cast("bigint").alias("n_spans"),
                        F.sha2(F.col("repeated.kept"), 256).alias("kept_sha256"))
