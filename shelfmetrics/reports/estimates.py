"""Approximate metrics computed with sketches, whose size does not grow with the number of loans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from shelfmetrics.functions.times import MICROS_PER_SECOND, utc_year
from shelfmetrics.operators.holdings import loans, title_loans
from shelfmetrics.operators.joins import lookup
from shelfmetrics.operators.labels import UNKNOWN_LABEL
from shelfmetrics.sources.tables import SourceTables

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 64


def estimate_borrowers_by_unit(tables: SourceTables) -> DataFrame:
    """Compute exact loan counts and approximate distinct borrowers per year and org unit, including descendants.

    One HyperLogLog sketch is built per lending unit and year, and only these aggregates are rolled up the hierarchy.
    """
    unit_sketches = (
        tables.circulation.where("usr IS NOT NULL AND xact_start IS NOT NULL")
        .groupBy("circ_lib", utc_year("xact_start").alias("loan_year"))
        .agg(
            count("*").alias("loans"),
            hll_sketch_agg("usr", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    approx_borrowers = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        tables.tree.with_ancestors(unit_sketches, "circ_lib")
        .groupBy("unit_id", "loan_year")
        .agg(F.sum("loans").alias("loans"), approx_borrowers.alias("borrowers"))
    )


def estimate_loan_length_quantiles(tables: SourceTables) -> DataFrame:
    """Estimate the p50, p90 and p99 loan duration (checkout to return) in seconds, per loan class and year."""
    duration_sql = (
        f"(unix_micros(checkin_time) - unix_micros(xact_start)) DIV {MICROS_PER_SECOND}"
    )
    returned_loans = (
        loans(tables)
        .where("checkin_time >= xact_start")
        .select(
            "copyid",
            utc_year("xact_start").alias("loan_year"),
            expr(duration_sql).alias("seconds"),
        )
    )
    loan_classes = tables.item_copy.select(
        col("id").alias("copyid"),
        coalesce(lower("circ_modifier"), lit(UNKNOWN_LABEL)).alias("loan_class"),
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "seconds", [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
    )
    return (
        lookup(returned_loans, loan_classes, "copyid")
        .groupBy("loan_class", "loan_year")
        .agg(count("*").alias("loans"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{pct}_seconds": col("quantiles")[i]
                for i, pct in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def estimate_popular_titles(
    tables: SourceTables, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: every title with at least ``min_share`` of a year's loans, and none below half that share.

    A frequent-items sketch with ``n`` counters overcounts by at most 3.5 / ``n`` of the loans. The sketch is
    sized to keep that error below ``min_share`` / 4, and the reporting threshold is 0.75 * ``min_share``.
    """
    num_counters = int(16 / min_share)
    top_k = int(2 / min_share)
    merge_group = pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    yearly_sketches = (
        title_loans(tables)
        .where("xact_start IS NOT NULL")
        .select(
            utc_year("xact_start").alias("loan_year"),
            merge_group.alias("merge_group"),
            "bibid",
        )
        .groupBy("loan_year", "merge_group")
        .agg(
            count("*").alias("loans"),
            expr(f"approx_top_k_accumulate(bibid, {num_counters}) AS sketch"),
        )
        .groupBy("loan_year")
        .agg(
            F.sum("loans").alias("year_loans"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
    )
    return (
        yearly_sketches.selectExpr(
            "loan_year", "year_loans", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .where(col("count") >= 0.75 * min_share * col("year_loans"))
        .selectExpr(
            "loan_year", "item AS bibid", "year_loans", "count AS estimated_loans"
        )
    )
