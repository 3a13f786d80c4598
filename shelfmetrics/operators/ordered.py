"""Skew-tolerant window calculations over ordered groups that may be too large for a single task.

Normal-sized groups use a plain window. Larger groups are range-partitioned by their sort order, the
window is applied per range, and an aggregate of the preceding ranges is joined in. The input is read
more than once, so checkpoint it if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, spark_partition_id

from shelfmetrics.operators.joins import join_null_safe, checkpoint_rows

GROUP_ROWS_PER_TASK = 100_000

_RANGE_HELPER_COLUMNS = ("_range", "_before")
_Transform = Callable[[DataFrame], DataFrame]


def _earlier(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_range_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a range partition id. The result is checkpointed because range bounds are resampled on every evaluation."""
    return checkpoint_rows(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    ).frame


def _apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    apply_per_group: _Transform,
    apply_per_range: _Transform,
) -> DataFrame:
    """Use ``apply_per_group`` for normal groups and ``apply_per_range`` for skewed groups or when there are no keys."""
    if not keys:
        return apply_per_range(_assign_range_ids(df, order_by))
    skewed_keys = checkpoint_rows(
        df.groupBy(*keys)
        .count()
        .where(col("count") > GROUP_ROWS_PER_TASK)
        .drop("count")
    )
    if not skewed_keys.rows:
        return apply_per_group(df)
    normal_df, skewed_df = (
        join_null_safe(df, skewed_keys.hinted(), keys, how) for how in ("anti", "semi")
    )
    return apply_per_group(normal_df).unionByName(
        apply_per_range(_assign_range_ids(skewed_df, [*keys, *order_by]))
    )


def _join_range_carry(
    ranged_df: DataFrame, carry_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return join_null_safe(
        ranged_df, checkpoint_rows(carry_df).hinted(), [*keys, "_range"]
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. ``order_by`` must have no ties."""

    def row_number_over(*partition_cols: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            .cast("long")
        )

    def apply_per_group(groups_df: DataFrame) -> DataFrame:
        group_size = F.count("*").over(Window.partitionBy(*keys))
        return groups_df.withColumns(
            {"position": row_number_over(*keys), "group_size": group_size}
        )

    def apply_per_range(ranged_df: DataFrame) -> DataFrame:
        range_sizes_df = ranged_df.groupBy(*keys, "_range").count()
        carry_df = range_sizes_df.select(
            *keys,
            "_range",
            coalesce(F.sum("count").over(_earlier(keys, ["_range"])), lit(0)).alias(
                "_before"
            ),
            F.sum("count").over(Window.partitionBy(*keys)).alias("group_size"),
        )
        joined_df = _join_range_carry(ranged_df, carry_df, keys)
        return joined_df.withColumn(
            "position", col("_before") + row_number_over(*keys, "_range")
        ).drop(*_RANGE_HELPER_COLUMNS)

    return _apply_by_group_size(df, keys, order_by, apply_per_group, apply_per_range)


def with_previous_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over the group's preceding rows (null for the first row)."""

    def apply_per_group(groups_df: DataFrame) -> DataFrame:
        return groups_df.withColumn(name, F.max(value).over(_earlier(keys, order_by)))

    def apply_per_range(ranged_df: DataFrame) -> DataFrame:
        carry_df = (
            ranged_df.groupBy(*keys, "_range")
            .agg(F.max(value).alias("_most"))
            .select(
                *keys,
                "_range",
                F.max("_most").over(_earlier(keys, ["_range"])).alias("_before"),
            )
        )
        max_in_range = F.max(value).over(_earlier([*keys, "_range"], order_by))
        return (
            _join_range_carry(ranged_df, carry_df, keys)
            .withColumn(name, greatest("_before", max_in_range))
            .drop(*_RANGE_HELPER_COLUMNS)
        )

    return _apply_by_group_size(df, keys, order_by, apply_per_group, apply_per_range)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, row_id: str
) -> DataFrame:
    """Compute each group's exact ``median`` without collecting its values. Even counts average the middle two."""
    numbered_df = with_row_number(
        df.select(*keys, value, row_id).dropna(subset=value), keys, [value, row_id]
    )
    middle_rows_df = numbered_df.where(
        "2 * position BETWEEN group_size AND group_size + 2"
    )
    return middle_rows_df.groupBy(*keys).agg(avg(value).alias("median"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``place``.

    Spark limits every group to ``count`` rows per task before the shuffle, so skewed groups
    do not need to be split here.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= count)
