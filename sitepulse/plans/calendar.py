"""Calendar dimension of the report days present in the facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.calendar import fiscal_quarter, fiscal_quarter_label, fiscal_year, month_name
from sitepulse.sources.tables import Sources


def fiscal_calendar(sources: Sources, fact: str = "dsrsecauto") -> DataFrame:
    """One row per distinct report day of ``fact`` with calendar and fiscal labels.

    The distinct days are found with a partial aggregate per scan task, so at
    most one row per day and task is shuffled.
    """
    days = sources.fact(fact).select(F.col("dsrdate").alias("date")).distinct()
    d = F.col("date")
    return days.select(
        "date",
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        fiscal_quarter(d).alias("fiscal_quarter"),
        fiscal_quarter_label(d).alias("fiscal_quarter_label"),
        fiscal_year(d).alias("fiscal_year"),
        month_name(d).alias("monthname"),
        F.year(d).alias("year"),
    )
