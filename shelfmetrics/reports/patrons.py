"""Patron reports: engagement, cohort retention and geographic reach."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    regexp_extract,
    trunc,
    when,
)

from shelfmetrics.functions.times import instant, utc_date, subtract_years
from shelfmetrics.operators import usage
from shelfmetrics.operators.joins import union_all
from shelfmetrics.operators.labels import UNKNOWN_LABEL, with_branch
from shelfmetrics.sources.tables import SourceTables

ENGAGEMENT_CLASSES = ("borrowing", "online_only", "lapsed", "never_used")


def summarize_engagement_by_branch(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Count patrons per home branch and status by engagement class: borrowed in the last year, only
    signed in during that year, lapsed, or never active.
    """
    year_ago = instant(subtract_years(as_of, 1))
    engagement = (
        when(col("patron_last_checkout_date") > year_ago, "borrowing")
        .when(col("patron_last_active") > year_ago, "online_only")
        .when(expr("patron_circ_count > 0 OR patron_last_active IS NOT NULL"), "lapsed")
        .otherwise("never_used")
    )
    counts_df = (
        usage.with_patron_usage(
            tables.patron.withColumnRenamed("id", "patronid"), tables, as_of
        )
        .join(usage.get_last_activity(tables.patron_activity), "patronid", "left")
        .withColumn("engagement", engagement)
        .groupBy("home_ou", usage.patron_status().alias("patron_status"))
        .agg(
            count("*").alias("patrons"),
            count_if(col("expire_date") <= instant(as_of)).alias("expired"),
            *(
                count_if(col("engagement") == name).alias(name)
                for name in ENGAGEMENT_CLASSES
            ),
        )
    )
    return with_branch(tables, counts_df, "home_ou", "patron_branch", "left").select(
        "home_ou",
        "patron_status",
        "patron_branch",
        "patrons",
        "expired",
        *ENGAGEMENT_CLASSES,
    )


def compute_cohort_retention(tables: SourceTables) -> DataFrame:
    """Count the borrowers in each quarterly signup cohort, for the signup quarter and each later one."""
    cohorts_df = tables.patron.where("create_date IS NOT NULL").select(
        col("id").alias("usr"),
        trunc(utc_date("create_date"), "quarter").alias("cohort"),
    )
    activity_df = (
        tables.circulation.where("usr IS NOT NULL AND xact_start IS NOT NULL")
        .groupBy("usr", trunc(utc_date("xact_start"), "quarter").alias("quarter"))
        .count()
        .join(cohorts_df, "usr")
        .where("quarter >= cohort")
    )
    # Rows from cohorts_df have a null quarter after the union, so their count is the cohort size.
    quarters_since = expr(
        "(year(quarter) - year(cohort)) * 4 + quarter(quarter) - quarter(cohort)"
    )
    cohort_size = F.max(expr("if(quarters_since IS NULL, borrowers, NULL)")).over(
        Window.partitionBy("cohort")
    )
    return (
        union_all([activity_df, cohorts_df])
        .groupBy("cohort", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("borrowers"), F.sum("count").alias("loans"))
        .select(
            "cohort",
            "quarters_since",
            cohort_size.alias("cohort_size"),
            "borrowers",
            "loans",
        )
        .where("quarters_since IS NOT NULL")
        .withColumn("retention", col("borrowers") / col("cohort_size"))
    )


def summarize_reach_by_zip(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Count non-deleted patrons and their year-to-date loans by home branch and five-digit ZIP code."""
    zip5 = nullif(regexp_extract("zip", r"^ *(\d{5})", 1), lit(""))
    patrons_df = tables.patron.where("NOT deleted").selectExpr(
        "id AS patronid", "home_ou"
    )
    return (
        usage.with_patron_usage(patrons_df, tables, as_of)
        .join(
            usage.get_latest_addresses(tables.patron_address, ["zip"]),
            "patronid",
            "left",
        )
        .groupBy("home_ou", coalesce(zip5, lit(UNKNOWN_LABEL)).alias("zip5"))
        .agg(
            count("*").alias("patrons"),
            count_if(col("patron_circ_ytd") > 0).alias("ytd_borrowers"),
            F.sum("patron_circ_ytd").alias("ytd_loans"),
        )
        .withColumn(
            "branch_share",
            col("patrons") / F.sum("patrons").over(Window.partitionBy("home_ou")),
        )
    )
