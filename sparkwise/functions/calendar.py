"""Calendar helpers: UTC day, hour and meteorological season."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels in sorted order; their position is the class index.
SEASONS = ["fall", "spring", "summer", "winter"]


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is UTC)."""
    return F.to_date(ts)


def season_of_month(month: Column) -> Column:
    """Months 3-5 spring, 6-8 summer, 9-11 fall, else winter."""
    return (
        F.when(month.between(3, 5), "spring")
        .when(month.between(6, 8), "summer")
        .when(month.between(9, 11), "fall")
        .otherwise("winter")
    )


def season(ts_or_date: Column) -> Column:
    return season_of_month(F.month(ts_or_date))


def season_index(season_col: Column) -> Column:
    """Index of a season label in the sorted label list (fall 0 .. winter 3)."""
    expr = F.lit(None).cast("int")
    for i, s in enumerate(SEASONS):
        expr = F.when(season_col == s, F.lit(i)).otherwise(expr)
    return expr


DUCKDB_SEASON_CASE = (
    "CASE WHEN month({x}) BETWEEN 3 AND 5 THEN 'spring' WHEN month({x}) BETWEEN 6 AND 8 THEN 'summer' "
    "WHEN month({x}) BETWEEN 9 AND 11 THEN 'fall' ELSE 'winter' END"
)
