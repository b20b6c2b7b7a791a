"""The three title variants of a document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order of the variants; it is also the tie order when picking the longest.
VARIANTS = ("original", "en", "jp")


def title_struct(missing: str | None = None) -> Column:
    """``struct<original, en, jp>`` from ``title`` and ``alternative_titles``.

    Values are kept exactly as stored. A missing variant is NULL, or the text
    ``missing`` when given (``missing='None'`` mirrors a loader that printed
    Python's None into the column).
    """
    parts = [F.col("title"), F.col("alternative_titles.en"), F.col("alternative_titles.ja")]
    if missing is not None:
        parts = [F.coalesce(p, F.lit(missing)) for p in parts]
    return F.struct(*[p.alias(n) for p, n in zip(parts, VARIANTS)])
