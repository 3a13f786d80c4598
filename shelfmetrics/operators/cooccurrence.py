"""Exact top-N co-occurring items per item, for baskets of any size.

Ordinary baskets emit each item pair once into a partial aggregation. The few very wide baskets are never
exploded this way. Their counts are added to the pairs from the ordinary baskets, and for pairs that occur
only in wide baskets, a block matrix multiplication finds each item's top N: items are hash-partitioned into
blocks, and one task receives the slices of the wide baskets that span a given pair of blocks.

Within a task, the widest baskets are never expanded into pairs. Each item gets a bitmask of those that
contain it, and items with equal masks are processed together.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    expr,
    lit,
    nullifzero,
    pmod,
    sort_array,
    struct,
)

from shelfmetrics.operators.joins import Checkpoint, lookup, checkpoint_rows
from shelfmetrics.operators.ordered import top_n_per_group

# Pickle this module by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDINARY_BASKET_ITEMS = 512
ENTRIES_PER_TASK = 1_000_000
PAIRS_PER_STEP = 2_000_000
WIDE_BASKET_PAIRS = 20_000
_MASK_BITS = 64


class _Side(NamedTuple):
    """Sparse basket-item matrix for one block, with items indexed by their position in the sorted ``ids``.

    ``item`` and ``basket`` hold the indices of each entry, and ``lengths`` the number of entries per basket.
    """

    ids: np.ndarray
    item: np.ndarray
    basket: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, basket_slices: pa.ChunkedArray) -> "_Side":
        item_lists = basket_slices.combine_chunks()
        lengths = item_lists.value_lengths().to_numpy().astype(np.int64)
        ids, item_idx = np.unique(item_lists.flatten().to_numpy(), return_inverse=True)
        return cls(
            ids, item_idx, np.repeat(np.arange(len(item_lists)), lengths), lengths
        )

    def masks(self, basket_bits: np.ndarray) -> np.ndarray:
        """Return the bitwise OR of each item's basket bits."""
        masks = np.zeros(len(self.ids), np.uint64)
        np.bitwise_or.at(masks, self.item, basket_bits[self.basket])
        return masks


def _positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values in a sorted array."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


class _WideBasketMasks:
    """Bitmask encoding of the widest baskets' contribution to the co-occurrence counts."""

    def __init__(self, items: _Side, others: _Side, weights: np.ndarray):
        pair_counts = items.lengths * others.lengths
        widest = np.flatnonzero(pair_counts > WIDE_BASKET_PAIRS)
        widest = widest[np.argsort(-pair_counts[widest])[:_MASK_BITS]]
        self.bits = np.zeros(len(weights), np.uint64)
        self.bits[widest] = np.uint64(1) << np.arange(len(widest), dtype=np.uint64)
        self._by_weight = {
            weight: self.bits[weights == weight].sum()
            for weight in np.unique(weights[widest])
        }
        self.item_masks, self.other_masks = items.masks(self.bits), others.masks(
            self.bits
        )

    def count(self, masks: np.ndarray) -> np.ndarray:
        """Return the weighted basket count for each mask."""
        total = np.zeros(len(masks), np.int64)
        for weight, bits in self._by_weight.items():
            total += weight * np.bitwise_count(masks & bits)
        return total

    def best_others(self, top_n: int, min_shared: int) -> np.ndarray:
        """Return each item's top co-occurring items based on the wide baskets alone, padded with -1.

        An item that shares no narrow basket with it can only reach the overall top N if it is one of these.
        """
        mask_order = np.argsort(self.other_masks, kind="stable")
        eligible = np.sort(
            mask_order[_positions_within_groups(self.other_masks[mask_order]) < top_n]
        )
        eligible_masks = self.other_masks[eligible]
        masks, mask_idx = np.unique(self.item_masks, return_inverse=True)
        top_by_mask = np.full((len(masks), top_n), -1)
        for index in np.flatnonzero(self.count(masks) >= min_shared):
            shared = self.count(eligible_masks & masks[index])
            kth = max(len(shared) - top_n, 0)
            candidates = np.flatnonzero(
                shared >= max(min_shared, np.partition(shared, kth)[kth])
            )
            selected = eligible[
                candidates[np.argsort(-shared[candidates], kind="stable")[:top_n]]
            ]
            top_by_mask[index, : len(selected)] = selected
        return top_by_mask[mask_idx]


def _iter_narrow_pairs(
    items: _Side, others: _Side, is_narrow: np.ndarray
) -> Iterator[tuple]:
    """Yield bounded batches: a range of items, then the item, other item and basket indices of their pairs."""
    entries = np.flatnonzero(is_narrow[items.basket])
    entries = entries[np.argsort(items.item[entries], kind="stable")]
    item_idx = items.item[entries]
    basket_idx = items.basket[entries]
    starts = np.cumsum(others.lengths) - others.lengths
    batch_ids = (
        np.cumsum(np.bincount(item_idx, others.lengths[basket_idx], len(items.ids)))
        // PAIRS_PER_STEP
    )
    for batch_items in np.split(
        np.arange(len(items.ids)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        batch = slice(*np.searchsorted(item_idx, [batch_items[0], batch_items[-1] + 1]))
        lengths = others.lengths[basket_idx[batch]]
        offsets = starts[basket_idx[batch]] - (np.cumsum(lengths) - lengths)
        other_idx = others.item[np.arange(lengths.sum()) + np.repeat(offsets, lengths)]
        yield batch_items, np.repeat(item_idx[batch], lengths), other_idx, np.repeat(
            basket_idx[batch], lengths
        )


def _iter_top_cooccurrences(
    items: _Side, others: _Side, weights: np.ndarray, count: int, min_shared: int
) -> Iterator[pa.Table]:
    """Yield the top co-occurring items in ``others`` for each item in ``items``."""
    wide_masks = _WideBasketMasks(items, others, weights)
    # Request one extra, since an item can be its own top match.
    wide_top = wide_masks.best_others(count + 1, min_shared)
    num_others = len(others.ids)
    for batch_items, item, other, basket in _iter_narrow_pairs(
        items, others, wide_masks.bits == 0
    ):
        wide_keys = (batch_items[:, None] * num_others + wide_top[batch_items])[
            wide_top[batch_items] >= 0
        ]
        pair_keys, pair_idx = np.unique(
            np.concatenate([item * num_others + other, wide_keys]), return_inverse=True
        )
        shared = np.bincount(
            pair_idx[: len(basket)], weights[basket], len(pair_keys)
        ).astype(np.int64)
        item, other = np.divmod(pair_keys, num_others)
        shared += wide_masks.count(
            wide_masks.item_masks[item] & wide_masks.other_masks[other]
        )
        selected = np.flatnonzero(
            (shared >= min_shared) & (items.ids[item] != others.ids[other])
        )
        selected = selected[np.lexsort((-shared[selected], item[selected]))]
        selected = selected[_positions_within_groups(item[selected]) < count]
        columns = {
            "item": items.ids[item[selected]],
            "other": others.ids[other[selected]],
            "shared": shared[selected],
        }
        yield pa.table(columns)


def _get_parallelism(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _choose_block_count(basket_items: DataFrame) -> int:
    """Return the smallest block count that uses all cores and keeps the average task input within its limit."""
    cores = basket_items.sparkSession.sparkContext.defaultParallelism
    candidates = [
        blocks
        for blocks in sorted({int(1.5**power) for power in range(30)})
        if blocks**2 >= cores
    ]
    size_exprs = [
        expr(f"zeroifnull(sum(count * least(count, {blocks})))")
        for blocks in candidates
    ]
    shuffle_sizes = (
        basket_items.groupBy("basket").count().select(array(*size_exprs)).first()[0]
    )
    feasible = (
        n
        for n, size in zip(candidates, shuffle_sizes, strict=True)
        if 2 * size <= ENTRIES_PER_TASK * n**2
    )
    return next(feasible, candidates[-1])


def _build_block_pairs(basket_items: DataFrame, blocks: int) -> DataFrame:
    """Return the distinct pairs of basket slices for each pair of blocks, with their basket counts."""
    slices = basket_items.groupBy(
        "basket", pmod(F.hash("item"), lit(blocks)).alias("block")
    ).agg(sort_array(collect_list("item")).alias("piece"))
    blocks_by_basket = slices.groupBy("basket").agg(
        collect_list("block").alias("blocks")
    )
    basket_blocks = blocks_by_basket.selectExpr(
        "basket", "blocks", "explode(blocks) AS block"
    )
    left_slices = slices.join(basket_blocks, ["basket", "block"]).selectExpr(
        "basket",
        "block",
        "piece",
        "explode(filter(blocks, other -> other >= block)) AS other_block",
    )
    right_slices = slices.selectExpr(
        "basket", "block AS other_block", "piece AS other_piece"
    )
    return (
        left_slices.join(right_slices, ["basket", "other_block"])
        .where("block != other_block OR size(piece) > 1")
        .groupBy("block", "other_block", "piece", "other_piece")
        .count()
    )


def _top_cooccurrences_by_block(
    basket_items: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return a superset of each item's top ``count`` co-occurring items, based on these baskets alone."""
    blocks = _choose_block_count(basket_items)

    def rank_block_pair(group: pa.Table) -> pa.Table:
        left = _Side.of(group["piece"])
        right = _Side.of(group["other_piece"])
        weights = group["count"].to_numpy()
        transposed = (
            [(right, left)] if group["block"][0] != group["other_block"][0] else []
        )
        directions = [(left, right), *transposed]
        return pa.concat_tables(
            batch
            for sides in directions
            for batch in _iter_top_cooccurrences(*sides, weights, count, min_shared)
        )

    return (
        _build_block_pairs(basket_items, blocks)
        # Fix the partition count: block pairs are small in bytes but expensive to process.
        .repartition(
            min(_get_parallelism(basket_items), blocks**2), "block", "other_block"
        )
        .groupBy("block", "other_block")
        .applyInArrow(rank_block_pair, "item bigint, other bigint, shared bigint")
    )


def _encode_wide_baskets(wide_entries: DataFrame, wide_sizes: Checkpoint) -> Checkpoint:
    """List each item's ``wide`` baskets, encoding the widest overall in ``mask`` and the overflow in ``further``."""
    widest = (
        [row.basket for row in wide_sizes.frame.orderBy(desc("count")).take(_MASK_BITS)]
        if wide_sizes.rows
        else []
    )
    bit = (
        nullifzero(
            array_position(lit(widest).cast("array<bigint>"), col("basket"))
        ).cast("int")
        - 1
    )
    encoded = (
        wide_entries.withColumn("bit", bit)
        .groupBy("item")
        .agg(
            collect_list("basket").alias("wide"),
            expr("zeroifnull(bit_or(shiftleft(1L, bit))) AS mask"),
            expr("collect_list(basket) FILTER (WHERE bit IS NULL) AS further"),
        )
    )
    return checkpoint_rows(
        encoded, most=F.max(F.size("wide")), most_further=F.max(F.size("further"))
    )


def _build_candidate_pairs(
    basket_items: DataFrame, wide_baskets: Checkpoint, min_shared: int
) -> DataFrame:
    """Return both directions of every pair in an ordinary basket that could reach ``min_shared``.

    ``shared`` includes the bitmask-encoded baskets; ``most`` is an upper bound on what overflow baskets can add.
    """
    wide_counts = wide_baskets.frame.selectExpr("item", "mask", "size(further) AS most")
    with_masks = lookup(
        basket_items, wide_baskets.hinted(wide_counts), "item", "left"
    ).fillna(0, ["mask", "most"])
    return (
        # Baskets are small in bytes but explode into many pairs, so their partitions must not be coalesced.
        with_masks.repartition(_get_parallelism(basket_items), "basket")
        .groupBy("basket")
        .agg(sort_array(collect_list(struct("item", "mask", "most"))).alias("content"))
        .selectExpr("content", "posexplode(content) AS (place, one)")
        .where("place > 0")
        .selectExpr("one", "content", "explode(sequence(0, place - 1)) AS earlier")
        .selectExpr(
            "one.item",
            "content[earlier].item AS other",
            "bit_count(one.mask & content[earlier].mask) AS masked",
            "least(one.most, content[earlier].most) AS most",
        )
        .groupBy("item", "other", "masked", "most")
        .agg((F.count("*") + col("masked")).alias("shared"))
        .where(col("shared") + col("most") >= min_shared)
        .selectExpr(
            "stack(2, item, other, other, item) AS (item, other)", "shared", "most"
        )
    )


def _add_overflow_basket_counts(
    pairs: DataFrame, wide_baskets: Checkpoint, count: int
) -> DataFrame:
    """Add overflow basket counts to ``shared`` for the pairs that can still reach an item's top ``count``.

    A pair is pruned if its upper bound is below what ``count`` other pairs of the item already have. For the rest,
    only the shorter of the two basket lists is exploded, so a hot item's list is not replicated across its pairs.
    """
    pairs = checkpoint_rows(pairs).frame
    thresholds = top_n_per_group(pairs, ["item"], [desc("shared")], count).where(
        col("place") == count
    )
    candidates = lookup(
        pairs, thresholds.selectExpr("item", "shared AS needed"), "item", "left"
    )
    candidates = checkpoint_rows(
        candidates.where("shared + most >= zeroifnull(needed)")
    ).frame
    overflow = wide_baskets.frame.where("size(further) > 0")
    with_sizes = lookup(
        candidates.where("most > 0"),
        overflow.selectExpr("item", "size(further) AS own"),
        "item",
    )
    oriented = with_sizes.selectExpr(
        "*",
        "if(own = most, item, other) AS short",
        "if(own = most, other, item) AS long",
    )
    overflow_entries = overflow.selectExpr("item", "explode(further) AS basket")
    short_side_baskets = lookup(
        oriented, overflow_entries.toDF("short", "basket"), "short"
    )
    shared_baskets = lookup(
        short_side_baskets,
        overflow_entries.toDF("long", "basket"),
        ["long", "basket"],
        "semi",
    )
    partial_counts = candidates.select("item", "other", "shared").union(
        shared_baskets.selectExpr("item", "other", "1L")
    )
    return partial_counts.groupBy("item", "other").agg(F.sum("shared").alias("shared"))


def get_top_cooccurrences(
    basket_items: DataFrame, count: int, min_shared: int = 1
) -> DataFrame:
    """Return the ``other`` items that co-occur most often with each ``item``, given distinct ``(basket, item)`` rows.

    Keeps the top ``count`` whose ``shared`` basket count is at least ``min_shared``, ranked in ``place``;
    ties go to the smaller id. All baskets are counted, regardless of size.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_shared)
    )
    basket_items = checkpoint_rows(
        lookup(basket_items, frequent_items, "item", "semi")
    ).frame
    wide_sizes = checkpoint_rows(
        basket_items.groupBy("basket")
        .count()
        .where(col("count") > ORDINARY_BASKET_ITEMS)
    )
    ordinary_entries, wide_entries = (
        lookup(basket_items, wide_sizes.hinted(), "basket", how)
        for how in ("anti", "semi")
    )
    wide_baskets = _encode_wide_baskets(wide_entries, wide_sizes)
    candidates = _build_candidate_pairs(ordinary_entries, wide_baskets, min_shared)
    if wide_baskets.measures["most_further"]:
        candidates = _add_overflow_basket_counts(candidates, wide_baskets, count)
    candidates = candidates.where(col("shared") >= min_shared).drop("most")
    if (wide_baskets.measures["most"] or 0) >= min_shared:
        eligible = wide_baskets.frame.where(F.size("wide") >= min_shared).selectExpr(
            "explode(wide) AS basket", "item"
        )
        # Deduplicate with max: a pair found by both paths has its full count in the ordinary candidates.
        combined = candidates.unionByName(
            _top_cooccurrences_by_block(eligible, count, min_shared)
        )
        candidates = combined.groupBy("item", "other").agg(
            F.max("shared").alias("shared")
        )
    return top_n_per_group(candidates, ["item"], [desc("shared"), "other"], count)
