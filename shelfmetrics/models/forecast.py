"""Forecast daily checkouts per library system for the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    greatest,
    lit,
    weekday,
    zeroifnull,
)

from shelfmetrics.functions.times import utc_date
from shelfmetrics.operators.joins import checkpoint_rows, union_all
from shelfmetrics.reports.loans import build_system_date_spine
from shelfmetrics.sources.tables import SourceTables

# Use 52-week years so that weekdays line up.
_YEAR_DAYS = 364
_RECENT_DAYS = 28
_SEASON_YEARS = 3

# Prior strength: at this many loans, a system's own estimate has the same weight as the consortium's.
_PRIOR_LOANS = 400


def _sum_loans_in_periods(*periods: tuple[int, int]) -> Column:
    """Sum the loans in half-open periods, given as day offsets from the start of the forecast."""
    predicate = " OR ".join(
        f"offset >= {start} AND offset < {end}" for start, end in periods
    )
    return expr(f"coalesce(sum(if({predicate}, loans, 0)), 0)")


def forecast_loans(tables: SourceTables, first: date, days: int = 28) -> DataFrame:
    """Return predicted and actual checkouts per system for ``days`` days starting at ``first``.

    The forecast is the level of the last four weeks, multiplied by the weekday's share and a seasonal
    factor from previous years. For systems with few loans, the level and shares are shrunk toward the
    consortium-wide estimates. Only days before ``first`` are used for fitting.
    """
    loan_counts = tables.circulation.groupBy(
        "circ_lib", utc_date("xact_start").alias("day")
    ).count()
    date_spine = build_system_date_spine(
        tables, first, first + timedelta(days=days - 1)
    )
    year_offsets = [-_YEAR_DAYS * years for years in range(1, _SEASON_YEARS + 1)]
    last_year = _sum_loans_in_periods((-_YEAR_DAYS, 0))
    recent = _sum_loans_in_periods((-_RECENT_DAYS, 0))
    daily = checkpoint_rows(
        union_all([tables.tree.with_system(loan_counts, "circ_lib"), date_spine])
        .groupBy("system_id", "day")
        .agg(zeroifnull(F.sum("count")).alias("loans"))
        .withColumns(
            {"offset": datediff("day", lit(first)), "weekday": weekday("day")}
        ),
        last_year=last_year,
        recent=recent,
        before_season=_sum_loans_in_periods(
            *((start - _RECENT_DAYS, start) for start in year_offsets)
        ),
        in_season=_sum_loans_in_periods(
            *((start, min(start + days, 0)) for start in year_offsets)
        ),
    )
    totals = daily.measures
    in_season = totals["in_season"] * _RECENT_DAYS / days
    seasonal_factor = (in_season + _PRIOR_LOANS) / (
        totals["before_season"] + _PRIOR_LOANS
    )

    system_window = Window.partitionBy("system_id")
    system_last_year = F.sum("last_year").over(system_window)
    system_recent = F.sum("recent").over(system_window)
    expected = system_last_year * (totals["recent"] / max(totals["last_year"], 1))
    sample_size = greatest(system_recent, expected)
    level = (sample_size * system_recent + _PRIOR_LOANS * expected) / (
        sample_size + _PRIOR_LOANS
    )
    prior_share = F.sum("last_year").over(Window.partitionBy("weekday")) / max(
        totals["last_year"], 1
    )
    share = (col("last_year") + 7 * _PRIOR_LOANS * prior_share) / (
        system_last_year + 7 * _PRIOR_LOANS
    )
    rates = (
        daily.frame.groupBy("system_id", "weekday")
        .agg(last_year.alias("last_year"), recent.alias("recent"))
        .select(
            "system_id",
            "weekday",
            (level * 7 / _RECENT_DAYS * share * seasonal_factor).alias(
                "predicted_loans"
            ),
        )
    )
    return (
        daily.frame.where(col("offset").between(0, days - 1))
        .join(rates, ["system_id", "weekday"])
        .selectExpr(
            "system_id",
            "day AS forecast_day",
            "loans AS actual_loans",
            "predicted_loans",
        )
    )
