"""Lenient parsing of the catalog's free-text dates.

The stores hold dates as ``Y-M-D``, ``Y-M``, ``Y``, ``D/M/Y`` or ``M/D/Y`` text,
unpadded, with stray blanks, or invalid. Each form is guarded by a regular
expression and parsed strictly, so an impossible date (month 13, February 30)
never silently rolls over; a missing month or day is filled with 1 and the
result carries its precision instead of inventing one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted forms, tried in this order after trimming blanks:
# year-month-day, year-month, year, day/month/year, month/day/year.
YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
YM = r"^([0-9]{4})-([0-9]{1,2})$"
Y = r"^([0-9]{4})$"
SLASHED = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _strict_date(year: Column, month: Column, day: Column) -> Column:
    """A date from numeric text parts, NULL unless it is a real calendar day."""
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date(raw: Column) -> Column:
    """``struct<value: date, precision: string>`` for a date text column.

    precision is ``day``, ``month`` or ``year``; text matching no form (the
    empty text included) gives value NULL and precision ``invalid``; NULL text
    gives a NULL struct.
    """
    t = F.regexp_replace(raw, r"^\s+|\s+$", "")
    ymd = _strict_date(F.regexp_extract(t, YMD, 1), F.regexp_extract(t, YMD, 2),
                       F.regexp_extract(t, YMD, 3))
    ym = _strict_date(F.regexp_extract(t, YM, 1), F.regexp_extract(t, YM, 2), F.lit("1"))
    y = _strict_date(F.regexp_extract(t, Y, 1), F.lit("1"), F.lit("1"))
    a = F.regexp_extract(t, SLASHED, 1)
    b = F.regexp_extract(t, SLASHED, 2)
    yr = F.regexp_extract(t, SLASHED, 3)
    dmy = _strict_date(yr, b, a)
    mdy = _strict_date(yr, a, b)
    ymd = F.when(t.rlike(YMD), ymd)
    ym = F.when(t.rlike(YM), ym)
    y = F.when(t.rlike(Y), y)
    dmy = F.when(t.rlike(SLASHED), dmy)
    mdy = F.when(t.rlike(SLASHED), mdy)
    value = F.coalesce(ymd, ym, y, dmy, mdy)
    precision = (F.when(ymd.isNotNull(), "day")
                 .when(ym.isNotNull(), "month")
                 .when(y.isNotNull(), "year")
                 .when(dmy.isNotNull() | mdy.isNotNull(), "day")
                 .otherwise("invalid"))
    return F.when(raw.isNotNull(), F.struct(value.alias("value"), precision.alias("precision")))


def date_value(raw: Column) -> Column:
    """Only the parsed date of ``parse_date``."""
    return parse_date(raw).getField("value")
