"""Date handling for flight dates stored as text.

Flight dates arrive as text, usually ``yyyy-MM-dd`` but sometimes unpadded
(``2017-3-5``), with a time (``2017-03-05 10:40``, ``2016-10-31T00:00:00Z``) or
with a day past the end of the month (``2017-02-30``).  Two readings exist:

* the *written* year and month: the first two dash-separated numbers, taken as
  they are, so ``2017-02-30`` stays in February;
* the *lenient* day: the leading year, month and day numbers with overflow
  rolled forward the way a lenient calendar does, so ``2017-02-30`` is
  ``2017-03-02``, ``2017-13-01`` is ``2018-01-01`` and ``2017-03-00`` is
  ``2017-02-28``.  Text after the day is ignored.

Both are plain column expressions, so they stay inside whole-stage codegen.
A text that does not start with the numbers makes the query fail instead of
silently turning into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_PATTERN = r"^(\d+)-(\d+)-(\d+)"
YM_PATTERN = r"^(\d+)-(\d+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_day(text: Column | str) -> Column:
    """The lenient calendar day of a ``y-m-d...`` text as a DateType column."""
    t = _col(text)
    y = F.regexp_extract(t, YMD_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, YMD_PATTERN, 2).cast("int")
    d = F.regexp_extract(t, YMD_PATTERN, 3).cast("int")
    day = F.date_add(F.add_months(F.make_date(y, F.lit(1), F.lit(1)), m - 1), d - 1)
    return F.when(t.rlike(YMD_PATTERN), day).otherwise(
        F.raise_error(F.concat(F.lit("flight date is not year-month-day: "), F.coalesce(t, F.lit("null"))))
    )


def iso_date_text(day: Column | str) -> Column:
    """A DateType column rendered as ``yyyy-MM-dd`` text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def written_year(text: Column | str) -> Column:
    """The year number as written at the start of the text."""
    t = _col(text)
    return F.when(t.rlike(YM_PATTERN), F.regexp_extract(t, YM_PATTERN, 1).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("flight date has no year-month: "), F.coalesce(t, F.lit("null"))))
    )


def written_month(text: Column | str) -> Column:
    """The month number as written after the first dash."""
    t = _col(text)
    return F.when(t.rlike(YM_PATTERN), F.regexp_extract(t, YM_PATTERN, 2).cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("flight date has no year-month: "), F.coalesce(t, F.lit("null"))))
    )


def year_month_label(year: Column | str, month: Column | str) -> Column:
    """``yyyy-MM`` text with a zero-padded month."""
    return F.concat(
        F.lpad(_col(year).cast("string"), 4, "0"), F.lit("-"), F.lpad(_col(month).cast("string"), 2, "0")
    )


def day_year_month(day: Column | str) -> Column:
    """``yyyy-MM`` of a DateType column."""
    return F.date_format(_col(day), "yyyy-MM")


def month_index(day: Column | str) -> Column:
    """Months since year 0 of a DateType column; consecutive months differ by one."""
    d = _col(day)
    return F.year(d) * 12 + F.month(d) - 1


def month_index_label(index: Column | str) -> Column:
    """``yyyy-MM`` text of a month index made by :func:`month_index`."""
    i = _col(index)
    return year_month_label(F.floor(i / 12).cast("int"), (F.pmod(i, F.lit(12)) + 1).cast("int"))


# SQL (DuckDB dialect) for the lenient day of a column named flight_date; tests
# use it to state the expected results of queries independently of Spark.
LENIENT_DAY_SQL = (
    "CAST(make_date(CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)-(\\d+)', 1) AS INT), 1, 1)"
    " + to_months(CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)-(\\d+)', 2) AS INT) - 1)"
    " + to_days(CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)-(\\d+)', 3) AS INT) - 1) AS DATE)"
)
WRITTEN_YEAR_SQL = "CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 1) AS INT)"
WRITTEN_MONTH_SQL = "CAST(regexp_extract(flight_date, '^(\\d+)-(\\d+)', 2) AS INT)"
