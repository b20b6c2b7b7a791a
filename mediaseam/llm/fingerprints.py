"""I-Match fingerprints of documents, in Spark SQL functions only.

A document is known by its distinct terms of middling rarity: very common terms
say little, very rare ones change with every edit. Several random subsets of
that lexicon are hashed separately, so that an edited text keeps the hashes of
the subsets it doesn't touch. Subsets come in four densities, for short and for
long documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mediaseam.llm.frames import documents, partitions, stored
from mediaseam.llm.quality_rules import SPACE

# Shares of all documents between which a term's document frequency must lie.
# A document of d distinct terms adds d to all frequencies together, so at most
# (mean d) / LEAST_SHARE terms qualify, however large the corpus is.
LEAST_SHARE, MOST_SHARE = 0.001, 0.2
# Subsets of each density; those of b bits hold one term in 2**b.
SUBSETS, DENSITY_BITS = 8, (1, 3, 5, 7, 9)


def terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), SPACE)), "")


def lexicon(docs: DataFrame, text: str = "text", least: float = LEAST_SHARE, most: float = MOST_SHARE) -> DataFrame:
    """``term``: hashes of the terms whose share of documents lies in the band."""
    total = docs.agg(F.count(F.lit(1)).alias("_total"))
    counts = docs.select(F.explode(terms(F.col(text))).alias("t")).groupBy(F.xxhash64("t").alias("term")).count()
    share = F.col("count") / F.col("_total")
    return counts.join(F.broadcast(total)).where((share >= least) & (share <= most)).select("term")


def fingerprints(texts: DataFrame, keys: list[str], words: DataFrame, text: str = "text") -> DataFrame:
    """``keys``, ``n_rows`` and the ``fingerprint`` of every text, six hexadecimal digits per lexicon subset.

    Rows with equal ``keys`` must have equal texts; ``n_rows`` counts them. The
    sum of the terms' hashes stands for their sorted list: it is the same in any
    order and, but for chance, for no other set of terms. A subset that has no
    term of the text gives zeros. A text without any term of the lexicon is known
    by all its terms, so that only an equal set of them matches; null and empty
    texts have zeros only. Texts of any length are read whole.
    """
    # An empty term marks each row: it counts repeated rows and keeps texts without known terms.
    found = (texts.select(*keys, F.transform(F.array_append(terms(F.coalesce(F.col(text), F.lit(""))), F.lit("")),
                                             lambda t: F.xxhash64(t)).alias("_t"))
             # All terms are combined before they become rows: beside explode that would be done again for each of them.
             .withColumn("_all", F.aggregate("_t", F.lit(0).cast("long"), lambda a, t: a.bitwiseXOR(t)))
             .select(*keys, "_all", F.explode("_t").alias("term"))
             .withColumn("_mark", F.col("term") == F.xxhash64(F.lit(""))))
    marked = words.unionByName(words.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term")))
    sums = []
    for bits in DENSITY_BITS:
        for k in range(SUBSETS):
            code = F.xxhash64("term", F.lit(100 * bits + k))
            chosen = ~F.col("_mark") & (code.bitwiseAND(F.lit((1 << bits) - 1)) == 0)
            sums.append(F.sum(F.when(chosen, F.shiftrightunsigned(code, 24)).otherwise(F.lit(0))).alias(f"_f{len(sums)}"))
    grouped = (found.join(F.broadcast(marked), "term").groupBy(*keys)
               .agg(F.sum(F.col("_mark").cast("long")).alias("n_rows"), F.first("_all").alias("_all"), F.count(F.lit(1)).alias("_n"), *sums))
    six = lambda number: F.lpad(F.lower(F.hex(number)), 6, "0")
    known = F.concat(*[six(F.expr(f"(_f{i} div n_rows) % 16777216")) for i in range(len(sums))])
    whole = F.concat(*[six(F.pmod(F.xxhash64("_all", F.lit(i)), F.lit(1 << 24))) for i in range(len(sums))])
    # Only the marks are left of a text without known terms.
    unknown = (F.col("_n") == F.col("n_rows")) & (F.col("_all") != F.xxhash64(F.lit("")))
    return grouped.select(*keys, "n_rows", F.when(unknown, whole).otherwise(known).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal subset hashes, 0 to 1, at the density where the two agree most.

    Subsets empty in both texts don't count; equal fingerprints give 1.
    """
    shares = []
    for d in range(len(DENSITY_BITS)):
        pairs = [(F.substring(a, 6 * i + 1, 6), F.substring(b, 6 * i + 1, 6)) for i in range(d * SUBSETS, (d + 1) * SUBSETS)]
        used = [(x != "000000") | (y != "000000") for x, y in pairs]
        same = sum((u & (x == y)).cast("int") for u, (x, y) in zip(used, pairs))
        # A few subsets say little: two are added that differ.
        shares.append(same / (sum(u.cast("int") for u in used) + F.lit(2)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(*shares))


def with_next(rows: DataFrame, value: str, out: str) -> DataFrame:
    """``rows`` with ``out``: ``value`` of the next row in descending ``doc_id``; after the last comes the first.

    Needs ``_twin`` to order rows of equal id; null ids come last; ``value``
    must not be null. Ids are cut at their quantiles into ranges of about as many
    rows each, and ordered within them; only each range's first row is looked up
    from the range before.
    """
    # Limits stand in groups: a row compares its id with the first of each group, then with one group.
    group = math.isqrt(4 * partitions(rows.sparkSession)) + 1
    at = [i / group ** 2 for i in range(group ** 2)]
    limits = rows.agg(F.percentile_approx("doc_id", at, 10 * group ** 2).alias("_l")).select(
        F.transform(F.sequence(F.lit(0), F.lit(group - 1)), lambda g: F.slice("_l", g * group + 1, F.lit(group))).alias("_limits"))
    reached = lambda limits: F.size(F.filter(limits, lambda x: x <= F.col("doc_id")))
    outer = F.greatest(reached(F.transform("_limits", lambda x: F.get(x, F.lit(0)))), F.lit(1)) - 1
    part = F.when(F.col("doc_id").isNull(), F.lit(-1)).otherwise(outer * group + reached(F.get("_limits", outer)))
    order = F.struct((-F.coalesce("doc_id", F.lit(0))).alias("a"), F.col("_twin").alias("b"))
    cut = rows.join(F.broadcast(limits)).withColumn("_range", part.cast("int")).drop("_limits")
    # One row per range from here on: its first row, and which range comes next.
    firsts = cut.groupBy("_range").agg(F.min(order).alias("_first"))
    down = Window.orderBy(F.desc("_range"))
    everything = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ahead = firsts.select("_range", F.coalesce(F.lead("_range").over(down), F.first("_range").over(everything)).alias("_next_range"))
    values = (cut.join(F.broadcast(firsts.withColumnRenamed("_range", "_r")), (F.col("_range") == F.col("_r")) & (order == F.col("_first")))
              .select(F.col("_range").alias("_next_range"), F.col(value).alias("_value")).dropDuplicates(["_next_range"]))
    heads = ahead.join(values, ["_next_range"]).select("_range", "_value")
    within = Window.partitionBy("_range").orderBy(F.desc_nulls_last("doc_id"), "_twin")
    return (cut.withColumn(out, F.lead(value).over(within)).join(heads, "_range", "left")
            .withColumn(out, F.coalesce(out, "_value")).drop("_range", "_value"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every text, of its edited version, and how alike neighbours are.

    The edited version ends with the beginning of the next document instead of
    its own last third, which shows how a fingerprint bears a heavy edit.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = documents(spark, base).select("doc_id", text.alias("text"), F.xxhash64(text).alias("_twin"))
    words = stored(lexicon(docs), "lexicon")
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    pairs = (with_next(docs, "text", "_next").withColumn("n_chars", F.length("text").cast("long"))
             .withColumn("_edited", F.concat(F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - cut),
                                             F.substring(F.col("_next"), F.lit(1), cut)))
             .withColumn("edited_sha256", F.sha2(F.col("_edited"), 256)))
    keys = ["doc_id", "_twin", "n_chars", "edited_sha256"]
    both = pairs.select(*keys, F.explode(F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("text")),
                                                 F.struct(F.lit(True).alias("edited"), F.col("_edited").alias("text")))).alias("v"))
    prints = fingerprints(both.select(*keys, "v.edited", "v.text"), [*keys, "edited"], words)
    prints = stored(prints.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"), F.max(F.when(~F.col("edited"), F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("edited"), F.col("fingerprint"))).alias("edited_fingerprint")), "fingerprints")
    rows = prints.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))))
    return with_next(rows, "fingerprint", "_next").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"))
