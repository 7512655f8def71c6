"""Date parsing and period keys.

Periods are carried as integers for arithmetic (``month_index = year*12 + month - 1``,
``quarter_index = year*4 + quarter - 1``) and as text labels for output (``yyyy-MM``, ``yyyyQn``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisio.functions.clean import strip_ws

# Accepted announcement date formats, in priority order: (whole-string pattern, Spark datetime format).
EVENT_DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_date(c: Column | str, pattern: str, fmt: str) -> Column:
    """Date if the whole text matches ``pattern`` and names a real calendar date, else null.

    ISO text behind its pattern is read with a plain cast, which needs no formatter."""
    c = _c(c)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(pattern), c.try_cast("date"))
    return F.when(c.rlike(pattern), F.try_to_date(c, fmt))


def parse_event_date(c: Column | str, formats=EVENT_DATE_FORMATS) -> Column:
    """Trim white space, then take the first format that reads the whole text as a real date."""
    s = strip_ws(c)
    return F.coalesce(*[try_date(s, pat, fmt) for pat, fmt in formats])


def month_label(d: Column | str) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(_c(d), "yyyy-MM")


def quarter_label(year: Column | str, quarter: Column | str) -> Column:
    """``yyyyQn``, for example 1999Q4."""
    return F.concat(_c(year).cast("string"), F.lit("Q"), _c(quarter).cast("string"))


def month_index(d: Column | str) -> Column:
    """Months since year 0: consecutive months differ by one, across year ends too."""
    d = _c(d)
    return F.year(d) * 12 + F.month(d) - 1


def ym_to_month_index(ym: Column | str) -> Column:
    """Month index of a ``yyyy-MM`` label; null if the label does not read."""
    ym = _c(ym)
    ok = ym.rlike(r"^\d{4}-\d{2}$")
    y = F.substring(ym, 1, 4).try_cast("int")
    m = F.substring(ym, 6, 2).try_cast("int")
    return F.when(ok & m.between(1, 12), y * 12 + m - 1)


def month_index_label(idx: Column | str) -> Column:
    """``yyyy-MM`` label of a month index."""
    idx = _c(idx)
    return F.format_string("%04d-%02d", F.floor(idx / 12).cast("int"), (idx % 12 + 1).cast("int"))


def quarter_index(year: Column | str, quarter: Column | str) -> Column:
    """Quarters since year 0: consecutive quarters differ by one."""
    return _c(year) * 4 + _c(quarter) - 1
