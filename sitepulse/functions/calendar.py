"""Calendar and fiscal labels of report days.

Daily tables carry the calendar quarter; monthly tables the fiscal quarter of
a fiscal year that starts in April.  ``year`` is always the calendar year.
Month names are English whatever the locale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fiscal years start in April: shifting a day back three months maps
# April-June to calendar quarter 1 and January-March to quarter 4.
FISCAL_START_SHIFT_MONTHS = 3

# Upper-case English month abbreviations, January first.
MONTH_NAMES = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name(d: str | Column) -> Column:
    """``JAN`` to ``DEC``; Spark formats dates in the US locale."""
    return F.upper(F.date_format(_col(d), "MMM"))


def fiscal_quarter(d: str | Column) -> Column:
    """April-June 1, July-September 2, October-December 3, January-March 4."""
    return F.quarter(F.add_months(_col(d), -FISCAL_START_SHIFT_MONTHS))


def fiscal_quarter_label(d: str | Column) -> Column:
    return F.concat(F.lit("Q"), fiscal_quarter(d).cast("string"))


def fiscal_year(d: str | Column) -> Column:
    """The calendar year in which the fiscal year started (January-March belong to the previous)."""
    return F.year(F.add_months(_col(d), -FISCAL_START_SHIFT_MONTHS))


def daily_calendar(d: str | Column) -> list[Column]:
    """``month, quarter`` (calendar), ``monthname, year`` of a report day."""
    c = _col(d)
    return [
        F.month(c).alias("month"),
        F.quarter(c).alias("quarter"),
        month_name(c).alias("monthname"),
        F.year(c).alias("year"),
    ]


def monthly_calendar(d: str | Column) -> list[Column]:
    """``month, quarter`` (fiscal), ``monthname, year`` (calendar) of a day of the month."""
    c = _col(d)
    return [
        F.month(c).alias("month"),
        fiscal_quarter(c).alias("quarter"),
        month_name(c).alias("monthname"),
        F.year(c).alias("year"),
    ]


def period_label(start: dt.date) -> dict[str, object]:
    """Labels of a whole-range scorecard period, taken from its first day."""
    fq = ((start.month - 1 - FISCAL_START_SHIFT_MONTHS) % 12) // 3 + 1
    return {
        "year": start.year,
        "month": start.month,
        "quarter": f"Q{fq}",
        "monthname": MONTH_NAMES[start.month - 1],
    }
