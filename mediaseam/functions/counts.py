"""Counts stored as text, such as the watch-status numbers of an anime."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five watch-status counts of an anime's statistics, in table order.
STATUS_COUNTS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")


def digit_text_to_int(text: Column) -> Column:
    """The integer value of decimal-digit text after trimming blanks, else NULL.

    ``' 12'`` gives 12; ``''``, ``'n/a'`` and values beyond INT give NULL.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
