"""Vectors as short codes: one codebook entry for each part of a vector.

Codebooks are learned by k-means over integer components, so that equal inputs
give equal codes on any cluster. Between rounds every part keeps bounds on its
distances (after Drake and Hamerly): its ``b`` closest entries in order, with an
upper bound for the closest, lower bounds for the others, and one outer bound for
all entries not kept. When the entries move, the bounds move by as much. Where
they still tell the closest entry apart, nothing is computed; elsewhere exact
integer distances decide, of the kept entries if the outer bound allows it, else
of all. ``b`` shrinks to what the last round needed.

The vectors and their bounds are a table that each round writes anew; only sums
over the parts of each entry reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import Successive
from mediaseam.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Components beyond this are set to it; squared distances then fit 64 bits.
LARGEST = 1 << 26
# Bounds closer than this share of their size count as equal, which leaves the case to integers.
MARGIN = 1 + 1e-9
# Share of searched parts for which the kept entries shall suffice.
SUFFICES = 0.95


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances; ``entries`` are those of all rows or of each row."""
    return np.square(parts[:, None, :] - entries).sum(axis=2)


def nearest(distance: np.ndarray, entry: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` closest entries of each row and their distances, ties by the lower index."""
    order = np.lexsort((entry, distance), axis=1)[:, :keep]
    return np.take_along_axis(entry, order, 1), np.take_along_axis(distance, order, 1)


def assign(parts: np.ndarray, entries: np.ndarray, drift: np.ndarray, kept: np.ndarray | None, bounds: np.ndarray | None,
           b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kept entries, bounds and search depth of the parts at one position.

    ``kept`` has the closest entry first. ``bounds`` holds its upper bound, the
    lower bounds of the others, and the outer bound. The depth is the number of
    lower bounds that didn't settle a part.
    """
    k, n = len(entries), len(parts)
    b = min(b, k)
    if kept is None:
        new, low, depth = np.zeros((n, b), np.int64), np.zeros((n, b + 1)), np.full(n, b)
        everything = np.arange(n)
    else:
        new, low = kept[:, :b].astype(np.int64), bounds.astype(float)
        low[:, b] = low[:, b:].min(axis=1)      # entries no longer kept fall under the outer bound
        low = low[:, :b + 1]
        low[:, 0] += drift[new[:, 0]]
        low[:, 1:b] -= drift[new[:, 1:]]
        low[:, b] -= drift.max()
        low[:, 1:] = np.minimum.accumulate(low[:, :0:-1], axis=1)[:, ::-1]
        reach = lambda rows: (low[rows, 1:] <= low[rows, :1] * MARGIN).sum(axis=1)
        depth = reach(np.arange(n))
        unsure = np.flatnonzero(depth)
        low[unsure, 0] = np.sqrt(squared_distances(parts[unsure], entries[new[unsure, :1]])[:, 0])
        depth[unsure] = reach(unsure)
        for m in range(1, b):
            rows = np.flatnonzero(depth == m)
            if len(rows):
                some = new[rows, :m + 1]
                new[rows, :m + 1], exact = nearest(squared_distances(parts[rows], entries[some]), some, m + 1)
                low[rows, :m + 1] = np.sqrt(exact)
        everything = np.flatnonzero(depth == b)
    if len(everything):
        entry = np.broadcast_to(np.arange(k), (len(everything), k))
        order, exact = nearest(squared_distances(parts[everything], entries), entry, b + 1)
        new[everything] = order[:, :b]
        low[everything, :exact.shape[1]] = np.sqrt(exact)
        if k == b:
            low[everything, b] = np.inf
    return new, low, depth


def rounded(bounds: np.ndarray) -> np.ndarray:
    """Bounds in half the space: the upper one rounded up, the others down."""
    short = bounds.astype(np.float32)
    short[..., 0] = np.nextafter(short[..., 0], np.float32(np.inf))
    short[..., 1:] = np.nextafter(short[..., 1:], np.float32(-np.inf))
    return short


STATE = "row {}, components array<int>, kept binary, bounds binary, depth binary, error bigint"


def assigned(vectors: DataFrame, books: np.ndarray, before: np.ndarray | None, b: int) -> DataFrame:
    """Every vector's parts with their ``b`` closest entries in ``books``, told from those kept under the books ``before``."""
    n_parts, k, width = books.shape
    drift = np.zeros((n_parts, k)) if before is None else np.sqrt(np.square(books - before).sum(axis=2))

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            components = batch.column("components").flatten().to_numpy().reshape(n, n_parts, width).astype(np.int64)
            kept = bounds = None
            if before is not None:
                binary = lambda name, kind: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(n, n_parts, -1)
                kept, bounds = binary("kept", np.uint8), binary("bounds", np.float32)
            done = [assign(components[:, p], books[p], drift[p], None if kept is None else kept[:, p],
                           None if bounds is None else bounds[:, p], b) for p in range(n_parts)]
            new, low, depth = (np.stack(x, axis=1) for x in zip(*done))
            code = new[:, :, 0]
            error = np.square(components - books[np.arange(n_parts), code]).sum(axis=(1, 2))
            rows = lambda values: pa.array([v.tobytes() for v in values], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("components"), rows(new.astype(np.uint8)), rows(rounded(low)),
                 rows(depth.astype(np.uint8)), pa.array(error)], ["row", "components", "kept", "bounds", "depth", "error"])

    return vectors.mapInArrow(move, STATE.format(vectors.schema["row"].dataType.simpleString()))


def part_sums(state: DataFrame, n_parts: int, k: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums and numbers of the parts of each entry, and how many parts were searched to which depth."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, depths = np.zeros((n_parts, k, width + 1), np.int64), np.zeros(257, np.int64)
        for batch in batches:
            n = len(batch)
            if n:
                binary = lambda name: np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint8).reshape(n, n_parts, -1)
                components = batch.column("components").flatten().to_numpy().reshape(n, n_parts, width)
                code = binary("kept")[:, :, 0]
                for p in range(n_parts):
                    np.add.at(sums[p], code[:, p], np.column_stack([components[:, p], np.ones(n, np.int64)]))
                depths += np.bincount(binary("depth").ravel(), minlength=257)
        values = np.append(sums.ravel(), depths)
        at = np.flatnonzero(values)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(values[at])], ["at", "value"])

    total = np.zeros(n_parts * k * (width + 1) + 257, object)
    for at, value in state.select("components", "kept", "depth").mapInArrow(add, "at bigint, value bigint") \
            .groupBy("at").agg(F.sum(F.col("value").cast("decimal(38,0)"))).collect():
        total[at] = int(value)
    sums = total[:-257].reshape(n_parts, k, width + 1)
    return sums[..., :-1], sums[..., -1], total[-257:]


def compress_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", n_parts: int = PARTS,
                     n_entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with a struct ``compressed`` (``code``, one byte a part, and squared ``error``), and the codebooks.

    Codebooks (part, entry, component) start as the parts of the vectors with the
    smallest keys and move to their parts' means, rounded down, for ``rounds``
    rounds; entries without parts stay. Distances are exact, ties go to the lower
    index. Vectors that are null, hold null or non-finite components, or differ in
    length from the first are left out. With fewer vectors than ``n_entries``
    there are as many entries as vectors; without any, the result is empty.
    Repeated rows and keys count as often as they occur; null keys start no entry
    unless others run out. Components beyond ``LARGEST`` are set to it. Other
    columns stay; one named ``compressed`` is replaced.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte a part: 1 to 256 entries")
    vectors = vectors.drop("compressed")
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    scaled = F.transform(value, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))),
                                                             F.lit(float(-LARGEST)))).cast("int"))
    usable = vectors.where(finite & (F.size(value) > 0)).select(
        F.struct(*[c for c in vectors.columns if c != vector]).alias("row"), scaled.alias("components"))
    first = [r.components for r in usable.orderBy(F.col("row")[key].asc_nulls_last(), "components").limit(n_entries).collect()]
    length = len(first[0]) if first else n_parts
    if length % n_parts:
        raise ValueError(f"{length} components can't be cut into {n_parts} equal parts")
    first = [v for v in first if len(v) == length] or [[0] * length]
    books = np.array(first, np.int64).reshape(len(first), n_parts, -1).swapaxes(0, 1).copy()
    n_parts, k, width = books.shape
    tables, before = Successive("vector-codes"), None
    b = max(1, n_entries // 4)
    state = usable.where(F.size("components") == length)
    for r in range(rounds + 1):
        state = tables.put(assigned(state, books, before, b))
        before = books
        if r < rounds:
            sums, count, depths = part_sums(state, n_parts, k, width)
            books = np.where(count[..., None] > 0, sums // np.maximum(count, 1)[..., None], before).astype(np.int64)
            if r:
                searched = np.cumsum(depths[1:b + 1])
                b = max(1, n_entries // 8, min(b, 1 + int(np.searchsorted(searched, SUFFICES * searched[-1]))))
    code = F.expr(f"concat({', '.join(f'substring(kept, {p * min(b, k) + 1}, 1)' for p in range(n_parts))})")
    return state.select("row.*", F.struct(code.alias("code"), "error").alias("compressed")), books


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes and errors of all embeddings, with the error of each label and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, base, "embeddings").select("vec_id", "embedding", "label"))
    coded = coded.select("vec_id", F.lower(F.hex("compressed.code")).alias("code"), F.col("compressed.error").alias("error"), "label")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
