"""Packing tokenized documents into sequences of fixed capacity by bin completion.

Only the number of pieces of each length matters for a packing, so the search
runs on that table (one count per length, whatever the corpus) and finds
fillings with how often to use each. Pieces are then numbered within their
length and look up their place.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, partitions, stored

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies of this kind split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The quick encoder can't hold runs of blanks of any length; texts with longer ones go to ``tokenizers`` itself.
LONG_BLANK = 10_000
_BLANKS = re.compile(r"\s{%d}" % LONG_BLANK)


def byte_encoder(path: str):
    """An encoder with the vocabulary of a byte-level ``tokenizers`` file.

    It gives the same ids several times faster. Such files write each byte as a
    printable character: itself if it is one, else the next unused one from 256.
    """
    import tiktoken
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): rank for token, rank in vocabulary["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def id_encoder(path: str):
    """Function from a text to its ids. The vocabulary's added tokens count as such wherever a text spells them."""
    quick, exact = byte_encoder(path), None

    def encode(text: str) -> list[int]:
        nonlocal exact
        if len(text) >= LONG_BLANK and _BLANKS.search(text):
            from tokenizers import Tokenizer
            exact = exact or Tokenizer.from_file(path)
            return exact.encode(text, add_special_tokens=False).ids
        return quick.encode(text, allowed_special="all")

    return encode


PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """``doc_id`` and one row per piece of its tokens: ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document's ids end with ``end_id``; a null text reads as empty and gives
    that one id. Longer documents are cut into full pieces, the first one taking
    what is left over. Texts may be of any length; repeated rows give repeated
    pieces. ``with_ids`` adds the ids themselves as ``ids``, and ``_key`` numbers
    the pieces once the result is stored.
    """
    end = np.asarray([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, key = id_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            owner, rows, ids = [], [], []
            for i, text in enumerate(batch.column("text")):
                data = np.asarray(encode(text.as_py() or ""), "<u4").tobytes() + end
                n = len(data) // 4
                at = 0
                for piece, to in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    part = data[4 * at:4 * to]
                    owner.append(i)
                    rows.append((piece, at, to - at, zlib.crc32(part)))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<i4"))
                    at = to
                if len(rows) > 20_000 or (with_ids and len(rows) > 2_000):
                    yield frame(batch, owner, rows, ids, key)
                    key += len(rows)
                    owner, rows, ids = [], [], []
            yield frame(batch, owner, rows, ids, key)
            key += len(rows)

    def frame(batch, owner, rows, ids, key) -> pa.RecordBatch:
        columns = np.asarray(rows, np.int64).reshape(-1, 4).T
        arrays = [batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(columns[0].astype(np.int32)),
                  *map(pa.array, columns[1:]), pa.array(key + np.arange(len(rows)))]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "_key"]
        if with_ids:
            arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
        return pa.RecordBatch.from_arrays(arrays, names)

    schema = f"doc_id bigint, {PIECE}, _key bigint" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(cut, schema)


def complete_bin(room: int, sizes: list[int], counts: dict[int, int], steps: int = 20_000) -> list[int]:
    """Sizes that together fill ``room`` best.

    Fillings are tried from large to small items, so one that could swap
    several items for a larger one comes after the better one. The incumbent is
    the best-fit filling; a branch is dropped once it can't waste less.
    """
    best: list[int] = []
    left = room
    for s in sizes:  # best fit: always the largest item that still fits
        n = min(left // s, counts[s])
        best += [s] * n
        left -= n * s
    waste, budget = left, steps
    smallest = sizes[-1] if sizes else 0
    stack: list[tuple[int, int, tuple[int, ...]]] = [(0, room, ())]
    while stack and waste and budget:
        budget -= 1
        i, left, chosen = stack.pop()
        if left < waste:
            best, waste = list(chosen), left
            if not waste:
                break
        if left < smallest:
            continue
        while i < len(sizes) and sizes[i] > left:
            i += 1
        if i < len(sizes):
            stack.append((i + 1, left, chosen))
            if chosen.count(sizes[i]) < counts[sizes[i]]:
                stack.append((i, left - sizes[i], (*chosen, sizes[i])))
    return best


def pack_lengths(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings with how many sequences use each, covering every piece counted in ``counts``.

    The largest length left is always placed next, with the best completion of
    its sequence, as often as the pieces last. Each filling uses up a length,
    so there are few fillings however many pieces there are.
    """
    left = {s: n for s, n in counts.items() if n > 0}
    packed = []
    while left:
        top = max(left)
        left[top] -= 1
        others = sorted((s for s, n in left.items() if n), reverse=True)
        filling = (top, *complete_bin(capacity - top, others, left))
        left[top] += 1
        uses = {s: filling.count(s) for s in set(filling)}
        times = min(left[s] // k for s, k in uses.items())
        packed.append((filling, times))
        left = {s: n - times * uses.get(s, 0) for s, n in left.items() if n > times * uses.get(s, 0)}
    return packed


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; rows must be stable under recomputation.

    Every row gets a place of its own, repeated rows too; sequences hold at most
    ``capacity`` tokens without gaps. An empty table stays empty.
    """
    spark = pieces.sparkSession
    keyed = pieces.withColumn("_salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4 * partitions(spark))))
    groups = keyed.groupBy("length", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "_salt", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("length", "_salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (keyed.withColumn("_rank", F.row_number().over(within) - 1).join(groups, ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_offset")).drop("_salt", "_offset"))
    counts = {int(r[0]): int(r[1]) for r in pieces.groupBy("length").count().collect()}
    # Ranks [from_rank, from_rank + times) of a length take one slot of a filling's sequences.
    slots, used, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in pack_lengths(counts, capacity):
        at = 0
        for size in filling:
            slots.append((size, used[size], sequence, at))
            used[size] += times
            at += size
        sequence += times
    slots.sort()
    length, from_rank, first, offset = np.asarray(slots, np.int64).reshape(-1, 4).T
    shift = max([1, *counts.values()]).bit_length() + 1
    key = (length << shift) + from_rank
    columns = ranked.select(*[c for c in pieces.columns], "_rank").columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            slot = np.searchsorted(key, (size << shift) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first[slot] + rank - from_rank[slot]), pa.array(offset[slot])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.select(*columns).mapInArrow(place, f"{kinds}, sequence_id bigint, offset bigint")


def packed_sequences(docs: DataFrame, tokenizer_dir: str, with_ids: bool = True) -> DataFrame:
    """Token pieces of ``docs`` with their places in training sequences."""
    pieces = stored(token_pieces(docs, os.path.join(tokenizer_dir, VOCABULARY), with_ids=with_ids), "token-pieces")
    placed = pack_pieces(pieces.drop("ids"))
    if with_ids:  # the ids wait aside while places are found
        placed = placed.join(pieces.select("_key", "ids"), "_key")
    return placed.drop("_key")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Places of every document's pieces; the vocabulary's folder comes from ``TOKENIZER_DIR``."""
    return packed_sequences(documents(spark, base), os.environ["TOKENIZER_DIR"], with_ids=False)
