"""Calendar arithmetic for monthly reports.

Months are first-of-month dates inside the engine and formatted only at the
edges.  Run parameters (``as_of``, a report stamp) are turned into literal
bounds on the driver, so that the filters they feed reach the Parquet scan;
the ``Column`` helpers do the same arithmetic per row.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a month (Spark datetime patterns).
MONTH_DASHED = "yyyy-MM"
DAY_DASHED = "yyyy-MM-dd"
DAY_COMPACT = "yyyyMMdd"
STAMP = "yyyyMM"
DAY_MONTH_YEAR = "dd/MM/yyyy"


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, k: int) -> dt.date:
    """First of the month ``k`` months after ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + k
    return dt.date(index // 12, index % 12 + 1, 1)


def parse_stamp(stamp: str) -> dt.date:
    """``yyyyMM`` -> first of that month."""
    return dt.date(int(stamp[:4]), int(stamp[4:6]), 1)


def stamp_of(day: dt.date) -> str:
    return f"{day.year:04d}{day.month:02d}"


def ym(day: dt.date) -> str:
    return f"{day.year:04d}-{day.month:02d}"


@dataclass(frozen=True)
class Window:
    """An inclusive range of month starts."""

    first: dt.date
    last: dt.date

    @property
    def first_ym(self) -> str:
        return ym(self.first)

    @property
    def last_ym(self) -> str:
        return ym(self.last)

    @property
    def first_compact(self) -> str:
        return self.first.strftime("%Y%m%d")

    @property
    def last_compact(self) -> str:
        return self.last.strftime("%Y%m%d")

    @property
    def end_exclusive(self) -> dt.date:
        return add_months(self.last, 1)

    def months(self) -> list[dt.date]:
        out, cur = [], self.first
        while cur <= self.last:
            out.append(cur)
            cur = add_months(cur, 1)
        return out


def history_window(as_of: dt.date) -> Window:
    """The 25 month starts from M-25 to M-1, M being ``as_of``'s month.

    It ends on the *first* of last month, so rows dated later in that month
    fall outside it when compared as days.
    """
    return Window(add_months(as_of, -25), add_months(as_of, -1))


def recent_window(as_of: dt.date) -> Window:
    """The three months M-3 to M-1."""
    return Window(add_months(as_of, -3), add_months(as_of, -1))


def report_months(as_of: dt.date, n: int = 12) -> Window:
    """The ``n`` complete months before ``as_of``'s month."""
    return Window(add_months(as_of, -n), add_months(as_of, -1))


@dataclass(frozen=True)
class ReportContext:
    """What a report stamp implies: report month, last months, axis origin."""

    stamp: str
    report_month: dt.date
    last_months: tuple[dt.date, ...]
    axis_origin: dt.date

    @property
    def axis_origin_text(self) -> str:
        return self.axis_origin.strftime("#%Y-%m-%d 00:00:00#")


def report_context(stamp: str, months: int = 3, origin_back: int = 24) -> ReportContext:
    """Stamp ``yyyyMM`` -> report month R = stamp - 1, ``[R-2, R-1, R]``, R-24."""
    report = add_months(parse_stamp(stamp), -1)
    last = tuple(add_months(report, -k) for k in range(months - 1, -1, -1))
    return ReportContext(stamp, report, last, add_months(report, -origin_back))


def trailing_window(stamp: str, n: int) -> tuple[dt.date, dt.date]:
    """Half-open ``[start, end)`` day range of the last ``n`` report months."""
    report = add_months(parse_stamp(stamp), -1)
    return add_months(report, -(n - 1)), add_months(report, 1)


# Column versions -------------------------------------------------------


def month_of(col: Column | str) -> Column:
    """First of the month of a date or timestamp column."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "MM")


def parse_month(col: Column | str, pattern: str = MONTH_DASHED) -> Column:
    """Text in ``pattern`` -> first-of-month date, NULL when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(F.try_to_date(c, pattern), "MM")


def shift_month(col: Column | str, k: int, style: str | None = None) -> Column:
    """Month ``k`` months away (across year ends), formatted when ``style`` is given.

    ``style`` is a datetime pattern, or ``"member"`` / ``"quoted"`` for the
    two dashboard filter spellings ``#yyyy-MM-01#`` and ``"yyyy-MM"``, or
    ``"origin"`` for an axis origin ``#yyyy-MM-01 00:00:00#``.
    """
    c = F.col(col) if isinstance(col, str) else col
    shifted = F.add_months(F.trunc(c, "MM"), k)
    if style is None:
        return shifted
    return format_month(shifted, style)


def format_month(month: Column, style: str) -> Column:
    if style == "member":
        return F.concat(F.lit("#"), F.date_format(month, "yyyy-MM-01"), F.lit("#"))
    if style == "quoted":
        return F.concat(F.lit('"'), F.date_format(month, MONTH_DASHED), F.lit('"'))
    if style == "origin":
        return F.concat(F.lit("#"), F.date_format(month, "yyyy-MM-01"), F.lit(" 00:00:00#"))
    return F.date_format(month, style)


def strict_date(col: Column | str, pattern: str = DAY_DASHED) -> Column:
    """A real calendar date written exactly in ``pattern``; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    shape = {DAY_DASHED: r"^\d{4}-\d{2}-\d{2}$", DAY_COMPACT: r"^\d{8}$", MONTH_DASHED: r"^\d{4}-\d{2}$"}[pattern]
    return F.when(c.rlike(shape), F.try_to_date(c, pattern))


def between_months(col: Column | str, start: dt.date | str, end: dt.date | str | None = None) -> Column:
    """Lower bound alone, or both bounds inclusive."""
    c = F.col(col) if isinstance(col, str) else col
    cond = c >= F.lit(start)
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond
