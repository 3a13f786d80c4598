"""Loan reports: top titles, intersystem flows, hierarchy and time rollups, and overdue or overlapping loans."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    trunc,
    when,
    zeroifnull,
)

from shelfmetrics.functions.times import days_before, instant, utc_date, utc_year
from shelfmetrics.operators.cooccurrence import get_top_cooccurrences
from shelfmetrics.operators.holdings import loans, title_loans
from shelfmetrics.operators.joins import lookup, join_null_safe, union_all
from shelfmetrics.operators.labels import with_branch
from shelfmetrics.operators.ordered import with_previous_max, top_n_per_group
from shelfmetrics.sources.tables import SourceTables

# Inclusive upper bound, in days overdue, of each aging band. The final band is unbounded and not listed.
OVERDUE_BANDS = {"1-7": 7, "8-30": 30, "31-90": 90, "91-365": 365}


def get_top_titles(tables: SourceTables, count: int = 10) -> DataFrame:
    """Return the most borrowed titles per lending system and year, breaking ties by lowest ``bibid``."""
    title_counts = (
        tables.tree.with_system(
            title_loans(tables).where("xact_start IS NOT NULL"), "circ_lib"
        )
        .groupBy("system_id", utc_year("xact_start").alias("loan_year"), "bibid")
        .agg(F.count("*").alias("loans"), count_distinct("usr").alias("borrowers"))
    )
    top_titles = top_n_per_group(
        title_counts, ["system_id", "loan_year"], [desc("loans"), "bibid"], count
    )
    return top_titles.join(
        tables.bib_record.selectExpr("id AS bibid", "title", "author"), "bibid", "left"
    ).select(
        "system_id",
        "loan_year",
        "place",
        "bibid",
        "title",
        "author",
        "loans",
        "borrowers",
    )


def find_co_borrowed_titles(
    tables: SourceTables, count: int = 5, min_shared: int = 3
) -> DataFrame:
    """Return the top co-borrowed titles for each title, ranked by shared borrowers. All borrowers are included."""
    baskets = (
        title_loans(tables)
        .where("usr IS NOT NULL")
        .selectExpr("usr AS basket", "bibid AS item")
    )
    return get_top_cooccurrences(baskets.distinct(), count, min_shared).selectExpr(
        "item AS bibid", "place", "other AS other_bibid", "shared AS shared_borrowers"
    )


def compute_intersystem_flows(tables: SourceTables) -> DataFrame:
    """Count loans per year, owning system and lending system, with the net flow between each pair."""
    loans_with_owner = tables.tree.with_system(
        title_loans(tables), "owning_lib", "owner_system"
    )
    flows = (
        tables.tree.with_system(
            loans_with_owner.where("xact_start IS NOT NULL"),
            "circ_lib",
            "lender_system",
        )
        .groupBy(
            utc_year("xact_start").alias("loan_year"), "owner_system", "lender_system"
        )
        .agg(F.count("*").alias("loans"), count_distinct("copyid").alias("item_count"))
    )
    system_cols = ["owner_system", "lender_system"]
    owner_total = F.sum("loans").over(Window.partitionBy("loan_year", "owner_system"))
    pair_total = F.sum("loans").over(
        Window.partitionBy("loan_year", least(*system_cols), greatest(*system_cols))
    )
    net_loans = when(expr("owner_system = lender_system"), 0).otherwise(
        2 * col("loans") - pair_total
    )
    return flows.withColumns(
        {"owner_share": col("loans") / owner_total, "net_loans": net_loans}
    )


def compute_monthly_rollup(tables: SourceTables) -> DataFrame:
    """Roll up monthly loans per org unit and its descendants, with year-to-date and same-month prior-year counts."""
    branch_counts = (
        tables.circulation.where("xact_start IS NOT NULL")
        .groupBy(
            "circ_lib", trunc(utc_date("xact_start"), "month").alias("month_start")
        )
        .count()
    )
    monthly_totals = (
        tables.tree.with_ancestors(branch_counts, "circ_lib")
        .groupBy("unit_id", "month_start")
        .agg(
            F.sum("count").alias("loans"),
            expr("sum(if(circ_lib = unit_id, count, 0)) AS own_loans"),
        )
    )
    year = F.year("month_start")
    month = F.month("month_start")
    ytd_window = Window.partitionBy("unit_id", year).orderBy("month_start")
    prev_year_window = (
        Window.partitionBy("unit_id").orderBy(year * 12 + month).rangeBetween(-12, -12)
    )
    return with_branch(tables, monthly_totals, "unit_id", "shortname").select(
        "unit_id",
        "month_start",
        "shortname",
        "loans",
        "own_loans",
        F.sum("loans").over(ytd_window).alias("ytd_loans"),
        coalesce(F.sum("loans").over(prev_year_window), lit(0)).alias(
            "prev_year_loans"
        ),
    )


def compute_overdue_aging(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Summarize unreturned, unclosed loans past their due date, per lending branch and aging band."""
    days_overdue = days_before("due_date", as_of)
    age_band = coalesce(
        *(
            when(days_overdue <= max_days, label)
            for label, max_days in OVERDUE_BANDS.items()
        ),
        lit("366+")
    )
    overdue_by_patron = (
        tables.circulation.where("checkin_time IS NULL AND xact_finish IS NULL")
        .where(col("due_date") < instant(as_of))
        .groupBy("circ_lib", age_band.alias("age_band"), "usr")
        .agg(F.count("*").alias("loans"), F.min("due_date").alias("oldest_due"))
    )
    barred_patrons = tables.patron.where("barred").selectExpr("id AS usr", "barred")
    band_totals = (
        lookup(overdue_by_patron, barred_patrons, "usr", "left")
        .groupBy("circ_lib", "age_band")
        .agg(
            F.sum("loans").alias("loans"),
            F.count("usr").alias("borrowers"),
            F.count("barred").alias("barred_borrowers"),
            F.min("oldest_due").alias("oldest_due"),
        )
    )
    return with_branch(tables, band_totals, "circ_lib", "branch", "left").select(
        "circ_lib",
        "age_band",
        "branch",
        "loans",
        "borrowers",
        "barred_borrowers",
        "oldest_due",
    )


def build_system_date_spine(
    tables: SourceTables, start_date: date, end_date: date
) -> DataFrame:
    """Build a date spine with one row per ``system_id`` and ``day`` from ``start_date`` through ``end_date``."""
    days = explode(sequence(lit(start_date), lit(end_date)))
    return tables.tree.systems().select("system_id", days.alias("day"))


def compute_daily_outstanding(
    tables: SourceTables, start_date: date, end_date: date
) -> DataFrame:
    """Count daily checkouts, returns and outstanding loans per system from ``start_date`` through ``end_date``.

    Each loan is modeled as a checkout and a return event rather than exploded into one row per day.
    Events before ``start_date`` form the opening balance.
    """
    checkout_date = utc_date("xact_start")
    return_date = utc_date("coalesce(checkin_time, xact_finish)")
    opening_date = lit(start_date - timedelta(days=1))
    events = (
        tables.circulation.where("xact_start IS NOT NULL")
        .select(
            "circ_lib",
            greatest(checkout_date, opening_date).alias("lent"),
            when(
                return_date.isNotNull(),
                greatest(return_date, checkout_date, opening_date),
            ).alias("ended"),
        )
        .selectExpr(
            "circ_lib", "stack(2, lent, true, ended, false) AS (day, is_checkout)"
        )
        .where(col("day") <= lit(end_date))
        .groupBy("circ_lib", "day")
        .agg(
            count_if("is_checkout").alias("checkouts"),
            expr("count_if(NOT is_checkout) AS returned"),
        )
    )
    outstanding = F.sum(col("checkouts") - col("returned")).over(
        Window.partitionBy("system_id").orderBy("day")
    )
    return (
        union_all(
            [
                tables.tree.with_system(events, "circ_lib"),
                build_system_date_spine(tables, start_date, end_date),
            ]
        )
        .groupBy("system_id", "day")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in ("checkouts", "returned"))
        )
        .withColumn("outstanding", outstanding)
        .where(col("day") >= lit(start_date))
        .withColumnRenamed("day", "calendar_day")
    )


def find_overlapping_loans(tables: SourceTables, as_of: datetime) -> DataFrame:
    """Find loans that started before an earlier loan of the same item had ended.

    ``double_scan`` flags duplicates: loans with the same start time, branch and patron as an earlier loan.
    """
    end_time = coalesce("checkin_time", "xact_finish", instant(as_of))
    scan_keys = ["copyid", "xact_start", "circ_lib", "usr"]
    intervals = (
        loans(tables)
        .where("xact_start IS NOT NULL")
        .select("circ_id", *scan_keys, end_time.alias("ended"))
    )
    with_previous_end = with_previous_max(
        intervals, ["copyid"], ["xact_start", "circ_id"], "ended", "out_until"
    )
    duplicate_scans = (
        intervals.groupBy(scan_keys)
        .agg(F.min("circ_id").alias("first_scan"), F.count("*").alias("scans"))
        .where("scans > 1")
    )
    return join_null_safe(
        with_previous_end.where("xact_start < out_until"),
        duplicate_scans,
        scan_keys,
        "left",
    ).selectExpr(
        "circ_id",
        "copyid",
        "xact_start AS checkout_date",
        "out_until",
        "(first_scan < circ_id) IS TRUE AS double_scan",
    )
