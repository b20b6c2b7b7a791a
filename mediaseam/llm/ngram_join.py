"""Near-duplicate texts by a chosen-path join over their sets of word n-grams.

Every set follows random paths: at each step a path continues with the few
n-grams of the set that fall into an interval drawn for the path so far. Similar
sets tend to choose the same n-grams and so meet at the end of a path; sets that
share little part early. Texts that meet are compared exactly. There are as many
runs as a pair at the threshold needs to meet with the wanted probability.

Where more texts meet than can be compared at once, they follow longer paths in
further runs, which parts those that only share a common passage. What still
stays together is compared tile against tile, whatever its size; only texts that
are already known to be of one class are spared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, partitions, stored
from mediaseam.llm.words import Words, mix, word_chunks
from mediaseam.operators.graph import connected_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
DEPTH = 3
# Different texts compared with each other at once; where more meet, they follow longer paths.
BLOCK = 256
# Times that a crowd is cut into such blocks at random, which finds its large classes at little cost.
CUTS = 3
# Texts, and bytes of their n-grams, in one tile of a class. Links are counted
# between every two tiles, each pair of tiles in a group of its own.
TILE, TILE_BYTES = 2048, 8 << 20
_BITS = 40
# Stands for a null id while texts are compared.
NO_ID = -(1 << 63)


def runs_needed(recall: float, depth: int) -> int:
    """Runs after which a pair at the threshold has met with probability ``recall``.

    Such a pair shares one continuation per step on average, so its paths
    survive like the lines of a branching process with one child each.
    """
    alive = 1.0
    for _ in range(depth):
        alive = 1 - math.exp(-alive)
    return math.ceil(math.log(1 - recall) / math.log(1 - alive))


def shingles(words: Words, size: int) -> np.ndarray:
    """Distinct n-grams as sorted integers: the text's index above, 40 bits of hash below.

    A text with fewer words than that has itself as its only n-gram.
    """
    hashes = words.hashes()
    at, codes = words.windows(hashes, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    owner = np.append(words.text[at], short)
    if len(short):
        whole = words.running().between(words.start[words.first[short]], words.end[words.first[short + 1] - 1])
        codes = np.append(codes, mix(whole, 5))
    return np.unique((owner.astype(np.uint64) << np.uint64(_BITS)) | (codes >> np.uint64(64 - _BITS)))


def chosen_paths(keys: np.ndarray, first: np.ndarray, similarity: float, runs: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner and code of every path's end; ``first`` says where each text's n-grams begin in ``keys``."""
    size = np.diff(first)
    filled = np.flatnonzero(size)
    owner = np.tile(filled, runs)
    path = np.repeat(mix(np.arange(runs), 6), len(filled))
    span = 1 << _BITS
    width = np.minimum(span, span / (similarity * np.maximum(size, 1))).astype(np.int64)
    for step in range(depth):
        base = owner.astype(np.int64) << _BITS
        low = (mix(path, 7) >> np.uint64(64 - _BITS)).astype(np.int64)
        high = low + width[owner]
        # An interval that runs over the end goes on at the beginning.
        start = np.searchsorted(keys, np.concatenate([base + low, base]).astype(np.uint64))
        end = np.searchsorted(keys, np.concatenate([base + np.minimum(high, span), base + np.maximum(high - span, 0)]).astype(np.uint64))
        count = end - start
        at = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        before = np.tile(np.arange(len(owner)), 2).repeat(count)
        owner, path = owner[before], mix(path[before] ^ mix(keys[at] & np.uint64(span - 1), 8), 9)
    return owner, path


def meetings(rows: DataFrame, block: int) -> DataFrame:
    """``block``, ``code``: texts that share a path's end, equal groups once; more than ``block`` texts are a ``crowd``."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(i).to_numpy().astype(np.uint64) for i in range(2)] for batch in batches]
        if not parts:
            return
        path, code = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(path, kind="stable")
        path, code = path[order], code[order]
        group = np.cumsum(np.append(True, path[1:] != path[:-1])) - 1
        count = np.bincount(group)
        name = np.zeros(len(count), np.uint64)
        np.add.at(name, group, mix(code, 10))
        useful = np.zeros(len(count), bool)
        useful[np.unique(name, return_index=True)[1]] = True
        keep = (useful & (count > 1))[group]
        yield pa.RecordBatch.from_arrays([pa.array(name[group][keep].view(np.int64)), pa.array(code[keep].view(np.int64)),
                                          pa.array((count > block)[group][keep])], ["block", "code", "crowd"])

    return rows.repartition(partitions(rows.sparkSession), "path").mapInArrow(meet, "block bigint, code bigint, crowd boolean").distinct()


def similar(sets: list[np.ndarray], split: int, similarity: float) -> np.ndarray:
    """Which of the sets before ``split`` resemble which from there on; all against all if it is 0."""
    size = np.array([len(s) for s in sets])
    left, right = (slice(split), slice(split, None)) if split else (slice(None), slice(None))
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    often = np.flatnonzero(count[column] > 1)               # the other n-grams are in one set only
    row, column = np.repeat(np.arange(len(sets)), size)[often], (np.cumsum(count > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(size[left]), len(size[right])), np.float32)
    width = (1 << 22) // len(sets) + 1                      # bounds the table of sets by n-grams
    for low in range(0, column[-1] + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        table = np.zeros((len(sets), width), np.float32)
        table[row[part], column[part] - low] = 1
        common += table[left] @ table[right].T
    if not split:
        np.fill_diagonal(common, size)
    return common >= similarity * (size[left][:, None] + size[right] - common) - 1e-3


def first_linked(sets: list[np.ndarray], similarity: float, split: int = 0) -> np.ndarray:
    """For each set the first one of its linked group; with ``split`` only links across it count."""
    if split:
        linked = similar(sets, split, similarity)
        left, right = np.arange(split), np.arange(split, len(sets))
        while True:
            lower = np.minimum(right, np.where(linked, left[:, None], len(sets)).min(0))
            back = np.minimum(left, np.where(linked, lower, len(sets)).min(1))
            if (lower == right).all() and (back == left).all():
                return np.append(left, right)
            left, right = back, lower
    if len(sets) == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([0, 0 if common >= similarity * (len(sets[0]) + len(sets[1]) - common) - 1e-3 else 1])
    linked, root = similar(sets, 0, similarity), np.arange(len(sets))
    while True:
        lower = np.where(linked, root, len(sets)).min(1)
        if (lower == root).all():
            return root
        root = lower


def by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by ``block`` as one table for each block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        cut = np.flatnonzero(np.append(True, block[1:] != block[:-1])[:len(block)])
        for low, high in zip(cut, [*cut[1:], len(block)]):
            if held and held[0].column("block")[0].as_py() != block[low]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.Table.from_batches(held)


def halves(table: pa.Table) -> tuple[pa.Table, int | None]:
    """A block with its first tile in front, and where the second begins: 0 for a single tile, none if one is empty."""
    if not table.column("crossing")[0].as_py():
        return table, 0
    table = table.sort_by("second")
    split = int((table.column("second").to_numpy() == 0).sum())
    return table, split if 0 < split < len(table) else None


def gram_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.unique(np.frombuffer(x.as_buffer(), "<u4")) for x in column]


def tiles_to_compare(crowds: DataFrame, classes: DataFrame, sizes: DataFrame, tile: int) -> DataFrame:
    """``block``, ``code``, ``second`` and ``crossing``: every two tiles of a crowd that may hold new links.

    ``crowds`` tells each ``code`` its ``crowd``. A class that would fill a tile gets
    tiles of its own, and these aren't compared with each other; the other texts share tiles.
    """
    members = (crowds.join(classes, "code", "left").join(sizes, "code")
               .select("crowd", "code", "bytes", F.coalesce("component", "code").alias("class")))
    number = F.ceil(F.greatest(F.count(F.lit(1)) / tile, F.sum("bytes") / TILE_BYTES))
    whole = members.groupBy("crowd", "class").agg(number.alias("tiles"), F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    whole = whole.withColumn("own", F.when((F.col("n") > tile / 2) | (F.col("bytes") > TILE_BYTES / 2), F.col("class")))
    shared = whole.where("own is null").groupBy("crowd").agg(
        F.ceil(F.greatest(F.sum("n") / tile, F.sum("bytes") / TILE_BYTES)).alias("shared"))
    whole = whole.join(shared, "crowd", "left")
    placed = (members.drop("bytes").join(whole.drop("n", "bytes"), ["crowd", "class"])
              .withColumn("tile", F.when(F.col("own").isNull(), F.xxhash64(F.pmod(F.xxhash64("class"), "shared")))
                          .otherwise(F.xxhash64("own", F.pmod(F.xxhash64("code"), "tiles")))).select("crowd", "code", "own", "tile"))
    every = placed.select("crowd", "own", "tile").distinct()
    pairs = (every.alias("a").join(every.alias("b"), "crowd")
             .where("a.tile <= b.tile and not (a.own is not null and a.own <=> b.own)")
             .select("crowd", F.col("a.tile").alias("low"), F.col("b.tile").alias("high")))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("tile"))
    return placed.join(sides, ["crowd", "tile"]).select(
        F.xxhash64("crowd", "low", "high").alias("block"), "code", (F.col("tile") != F.col("low")).cast("int").alias("second"),
        (F.col("low") != F.col("high")).alias("crossing"))


@dataclass
class Classes:
    """Every row's id and n-gram code, and what was found about each code."""

    texts: DataFrame        # _id, code
    found: DataFrame        # code, class_code, class_id, n_copies, n_links


def coded(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams, where each text's begin, and one code per set of them; 0 for no words."""
    keys = shingles(words, size)
    first = np.searchsorted(keys, np.arange(len(words.first), dtype=np.uint64) << np.uint64(_BITS))
    sums = np.append(np.uint64(0), np.cumsum(mix(keys & np.uint64((1 << _BITS) - 1), 12)))
    count = np.diff(first)
    code = mix((sums[first[1:]] - sums[first[:-1]]) + count.astype(np.uint64), 13)
    return keys, first, np.where(count > 0, code, 0).astype(np.uint64).view(np.int64)


def find_classes(docs: DataFrame, size: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL,
                 depth: int = DEPTH, block: int = BLOCK, tile: int = TILE, count_links: bool = True) -> Classes:
    """Link texts whose sets of ``size``-word n-grams have a Jaccard similarity of ``similarity`` or more.

    Without ``count_links``, classes are the same and cheaper, but ``n_links`` is null.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("_id"),
                        F.coalesce(F.col("text"), F.lit("")).alias("_text"))

    runs, more_runs = runs_needed(recall, depth), runs_needed(recall, 2 * depth)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_chunks(batch, "_text"):
                keys, first, code = coded(words, size)
                owner, path = chosen_paths(keys, first, similarity, runs, depth)
                order = np.argsort(owner, kind="stable")
                cut = np.searchsorted(owner[order], np.arange(len(part) + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(code), pa.ListArray.from_arrays(pa.array(cut, pa.int32()),
                                                                               pa.array(path[order].astype(np.int64)))],
                    ["_id", "code", "paths"])

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ends of longer paths, from the stored n-grams."""
        for batch in batches:
            at = np.cumsum([0, *(x.as_buffer().size for x in batch.column("grams"))])
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(at, at[low] + TILE_BYTES // 4, "right")) - 1)
                sets = gram_sets(batch.column("grams").slice(low, high - low))
                keys = np.concatenate([(np.uint64(i) << np.uint64(_BITS)) | (g.astype(np.uint64) << np.uint64(_BITS - 32))
                                       for i, g in enumerate(sets)])
                owner, path = chosen_paths(keys, np.cumsum([0, *map(len, sets)]), similarity, more_runs, 2 * depth)
                yield pa.RecordBatch.from_arrays([pa.array(path.view(np.int64)), batch.column("code").take(pa.array(owner + low))],
                                                 ["path", "code"])
                low = high

    def set_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_chunks(batch, "_text"):
                keys, first, code = coded(words, size)
                low = (keys & np.uint64(0xFFFFFFFF)).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(code), pa.array([low[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                    ["code", "grams"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for table in by_block(batches):
            table, split = halves(table)
            if split is None:
                continue
            code, root = table.column("code").to_numpy(), first_linked(gram_sets(table.column("grams")), similarity, split)
            other = root != np.arange(len(root))
            rows.append((code[other], code[root][other]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["src", "dst"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for table in by_block(batches):
            table, split = halves(table)
            if split is None:
                continue
            code, copies = (table.column(c).to_numpy() for c in ("code", "n_copies"))
            linked = similar(gram_sets(table.column("grams")), split, similarity)
            degree = np.concatenate([linked @ copies[split:], copies[:split] @ linked]) if split else linked @ copies - copies
            rows.append((code, degree))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*rows)], ["code", "degree"])

    def both_ways(links: DataFrame) -> DataFrame:
        return links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links.select(F.col("src").alias("vertex")).distinct(), links).withColumnRenamed("vertex", "code")

    texts = stored(keyed.mapInArrow(sketch, "_id bigint, code bigint, paths array<bigint>"), "ngram-paths")
    sets = (texts.where("code != 0").groupBy("code")
            .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("n_copies"), F.first("paths").alias("paths")))
    together = stored(meetings(sets.select(F.explode("paths").alias("path"), "code"), block), "ngram-meetings")
    # Only one text of each set that met another is read again for the comparison; more where ids repeat.
    wanted = together.select("code").distinct().join(sets.select("code", "_first", "n_copies"), "code")
    grams = stored(keyed.join(wanted.select(F.col("_first").alias("_id")).distinct(), "_id", "left_semi").select("_text")
                   .mapInArrow(set_of, "code bigint, grams binary").join(wanted.select("code", "n_copies"), "code")
                   .dropDuplicates(["code"]), "ngram-sets")

    def gathered(groups: DataFrame) -> DataFrame:
        """``groups`` of ``block`` and ``code`` with the n-grams, a block's rows one after the other."""
        return (groups.join(grams, "code").repartition(partitions(docs.sparkSession), "block").sortWithinPartitions("block")
                .select("block", "code", "n_copies", "second", "crossing", "grams"))

    def links(groups: DataFrame, purpose: str) -> DataFrame:
        return both_ways(stored(gathered(groups).mapInArrow(link, "src bigint, dst bigint").distinct(), purpose))

    def alone(groups: DataFrame) -> DataFrame:
        return groups.select("block", "code", F.lit(0).alias("second"), F.lit(False).alias("crossing"))

    groups, crowds = together.where("not crowd"), None
    crowded = together.where("crowd").select("code").distinct()
    if not crowded.isEmpty():
        longer = grams.join(crowded, "code", "left_semi").select("code", "grams").mapInArrow(go_on, "path bigint, code bigint")
        further = stored(meetings(longer, block), "ngram-further-meetings")
        groups, crowds = groups.unionByName(further.where("not crowd")).distinct(), further.where("crowd")
    edges = links(alone(groups), "ngram-links")
    if crowds is None or crowds.isEmpty():
        classes = components(edges)
    else:
        least = crowds.groupBy("block").agg(F.min("code").alias("dst"))
        chains = both_ways(crowds.join(least, "block").select(F.col("code").alias("src"), "dst").distinct())
        gathering = components(chains).withColumnRenamed("component", "crowd")
        parts = gathering.groupBy("crowd").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
        cut = F.xxhash64("crowd", "time", F.pmod(F.xxhash64("code", "time"), "parts")).alias("block")
        random = gathering.join(parts, "crowd").withColumn("time", F.explode(F.sequence(F.lit(1), F.lit(CUTS)))).select(cut, "code")
        edges = edges.unionByName(links(alone(random), "ngram-random-links")).distinct()
        classes = components(edges)
        more = links(tiles_to_compare(gathering, classes, grams.select("code", F.octet_length("grams").alias("bytes")), tile),
                     "ngram-crowd-links")
        if not more.isEmpty():
            classes = components(edges.unionByName(more).distinct())
    members = sets.drop("paths").join(classes, "code", "left").withColumn("class_code", F.coalesce("component", "code"))
    firsts = members.groupBy("class_code").agg(F.min("_first").alias("class_id"))
    found = members.join(firsts, "class_code")
    if count_links:
        tiles = (classes.join(grams.select("code", F.octet_length("grams").alias("bytes")), "code").groupBy("component")
                 .agg(F.ceil(F.greatest(F.count(F.lit(1)) / tile, F.sum("bytes") / TILE_BYTES)).cast("int").alias("tiles")))
        pairs = (classes.join(tiles, "component").withColumn("mine", F.pmod(F.xxhash64("code"), "tiles").cast("int"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                 .select(F.xxhash64("component", F.least("mine", "other"), F.greatest("mine", "other")).alias("block"), "code",
                         (F.col("mine") > F.col("other")).cast("int").alias("second"), (F.col("mine") != F.col("other")).alias("crossing")))
        degree = (gathered(pairs)
                  .mapInArrow(count, "code bigint, degree bigint").groupBy("code").agg(F.sum("degree").alias("degree")))
        found = found.join(degree, "code", "left").withColumn("n_links", F.coalesce("degree", F.lit(0)) + F.col("n_copies") - 1)
    else:
        found = found.withColumn("n_links", F.lit(None).cast("bigint"))
    found = found.select("code", "class_code", "class_id", "n_copies", "n_links")
    return Classes(texts.select("_id", "code"), found)


def _described(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with ``_id`` and ``code`` and their struct ``near``; a text without words is a class of its own."""
    given = lambda name, other: F.coalesce(F.col(name), other).cast("bigint").alias(name)
    return rows.join(found, "code", "left").withColumn("near", F.struct(
        F.nullif(F.coalesce("class_id", "_id"), F.lit(NO_ID)).alias("class_id"), given("n_links", F.lit(0)),
        given("n_copies", F.lit(1)), given("class_code", F.xxhash64("_id"))))


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with a struct ``near``: ``class_id``, ``n_links``, ``n_copies`` and ``class_code``.

    Linked texts form classes; ``options`` are those of ``find_classes``.
    ``class_id`` is a class's smallest ``doc_id`` (a null one is smallest),
    ``class_code`` tells classes apart also where ids repeat. ``n_copies``
    counts the documents with the same n-grams, ``n_links`` all other documents
    of the class similar to this one, whatever the size of the class: each
    pair of different texts is compared, a tile of texts against another at a
    time, and only the numbers leave the task. Repeated rows count as
    documents of their own. Documents without words resemble nothing; texts of
    any length are compared whole. Other columns stay; one named ``near`` is replaced.
    """
    docs = docs.drop("near")
    found = find_classes(docs, **options).found
    size = options.get("size", WORDS)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in word_chunks(batch, "_text"):
                yield pa.RecordBatch.from_arrays([part.column("_row"), part.column("_id"), pa.array(coded(words, size)[2])],
                                                 ["_row", "_id", "code"])

    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("_id"),
                       F.col("text").alias("_text"))
    kinds = rows.select("_row").schema[0].dataType.simpleString()
    return _described(rows.mapInArrow(code, f"_row {kinds}, _id bigint, code bigint"), found).select("_row.*", "near")


def one_per_class(docs: DataFrame) -> DataFrame:
    """``docs`` with only the document of smallest id left of every class; a repeated row stays once."""
    near = near_duplicates(docs, count_links=False)
    return (near.where(F.col("doc_id").eqNullSafe(F.col("near.class_id"))).withColumn("_class", F.col("near.class_code"))
            .dropDuplicates(["_class"]).select(*docs.columns))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    classes = find_classes(documents(spark, base))
    return _described(classes.texts, classes.found).select(
        F.nullif("_id", F.lit(NO_ID)).alias("doc_id"), "near.class_id", "near.n_links", "near.n_copies")
