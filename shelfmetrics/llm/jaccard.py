"""Exact Jaccard self-join on word shingles, using prefix filtering with token combinations.

The filter follows Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for unstructured
text". Tokens are partitioned into classes by frequency. A set is indexed by the single tokens of the rarest
class in its prefix, by pairs from the next class, triples from the next, and so on. The prefix is extended
until two similar sets are guaranteed to share a signature. Candidates are verified against the full sets.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmetrics.llm.arrays import (
    rows_to_batches,
    each_row,
    mix64,
    rebatch_by_size,
    expand_ranges,
    ranks_in_runs,
)
from shelfmetrics.llm.frames import (
    Store,
    interim_tables,
    get_shuffle_partitions,
    stored,
    unpacked,
    add_connected_components,
)
from shelfmetrics.llm.shingles import LEVEL_SHIFT, build_ordered_sets
from shelfmetrics.operators.components import connected_components
from shelfmetrics.operators.joins import (
    lookup,
    join_null_safe,
    checkpoint_rows,
    union_all,
)
from shelfmetrics.operators.ordered import top_n_per_group

_ENTRY_SCHEMA = "signature long, node long, size long, reach long, typicality double"
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})

# Approximate number of sets per slice when salting the self-join on signature.
_SLICE_SETS = 1024

# Target size of the token data in one band. A task holds at most two bands in memory.
_BAND_BYTES = 2**23


@dataclass(frozen=True)
class PrefixFilter:
    """Generates prefix signatures for a similarity threshold.

    ``class_levels`` holds the maximum frequency level of every token class except the last.
    """

    threshold: Fraction
    class_levels: Sequence[int]

    def signatures(
        self, tokens: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures, and the reach of each, for a set of ``size`` whose most frequent members are ``tokens``.

        The reach is the largest candidate set size for which a signature is needed, and decreases along
        the prefix. Two sets are matched on the signatures for the size band of the smaller one.
        """
        min_overlap = math.ceil(size * self.threshold)
        bands = range(min_overlap.bit_length() - 1, size.bit_length())
        parts = [
            part
            for band in bands
            for part in self._combinations(tokens, len(tokens) - min_overlap, band)
        ]
        signatures, misses = (
            np.concatenate(column) for column in zip(*parts, strict=True)
        )
        order = np.argsort(misses, kind="stable")
        signatures, first_idx = np.unique(signatures[order], return_index=True)
        ratio = 1 + 1 / self.threshold
        return (
            signatures,
            (len(tokens) - misses[order][first_idx])
            * ratio.numerator
            // ratio.denominator
            - size,
        )

    def _combinations(
        self, tokens: np.ndarray, max_misses: int, band: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield signatures with the number of tokens a candidate must be missing if it shares no earlier signature.

        Each class is hashed into buckets and only tokens in the same bucket are combined, which keeps the number
        of combinations proportional to the set size. A candidate can share k - 1 tokens per bucket without sharing
        a signature, so the bucket count is capped to keep that total below the required overlap.
        """
        slack = np.arange(len(self.class_levels) + 1)
        bucket_counts = (
            (math.ceil(2**band * self.threshold) - 1) * slack // max(1, slack @ slack)
        )
        token_class = np.searchsorted(self.class_levels, tokens >> LEVEL_SHIFT)
        token_class[bucket_counts[token_class] == 0] = 0
        bucket_ids = (
            token_class << 32
            | (tokens % 2**32).astype(np.int64)
            % np.maximum(bucket_counts, 1)[token_class]
        )
        bucket_order = np.argsort(bucket_ids, kind="stable")
        bucket_ranks = ranks_in_runs(bucket_ids[bucket_order])
        sorted_positions = np.argsort(bucket_order)
        last_token_idx = np.flatnonzero(bucket_ranks[sorted_positions] >= token_class)[
            : max_misses + 1
        ]
        for num_extra_tokens in np.unique(token_class[last_token_idx]):
            misses = np.flatnonzero(token_class[last_token_idx] == num_extra_tokens)
            positions = sorted_positions[last_token_idx[misses]]
            signatures = tokens[last_token_idx[misses]]
            for _ in range(num_extra_tokens):
                num_choices = bucket_ranks[positions]
                positions = expand_ranges(positions - num_choices, num_choices)
                misses = np.repeat(misses, num_choices)
                signatures = (
                    np.repeat(mix64(signatures), num_choices)
                    + tokens[bucket_order[positions]]
                )
            yield signatures, misses

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield inverted index entries for batches with ``node``, ``size`` and ``tokens`` columns."""
        for batch in rebatch_by_size(batches, "tokens", 2**21):
            sets = [
                np.frombuffer(tokens, np.uint64)
                for tokens in batch["tokens"].to_pylist()
            ]
            sizes = batch["size"].to_numpy()
            signatures, max_candidate_sizes = zip(
                *map(self.signatures, sets, sizes.tolist()), strict=True
            )
            counts = list(map(len, signatures))
            yield pa.record_batch(
                {
                    "signature": np.concatenate(signatures).view(np.int64),
                    "node": np.repeat(batch["node"].to_numpy(), counts),
                    "size": np.repeat(sizes, counts),
                    "reach": np.concatenate(max_candidate_sizes),
                    "typicality": np.repeat(
                        [(tokens >> LEVEL_SHIFT).sum() for tokens in sets] / sizes,
                        counts,
                    ),
                }
            )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Return the pairs that meet the Jaccard threshold. Within each tile, set rows must precede pair rows."""

    def iter_matches() -> Iterator[tuple[int, int]]:
        for _, rows in itertools.groupby(each_row(batches), itemgetter(0)):
            sets = {}
            for _, a, b, size, tokens in rows:
                if b is None:
                    sets[a] = size, np.frombuffer(tokens, np.uint64)
                    continue
                (size_a, tokens_a), (size_b, tokens_b) = sets[a], sets[b]
                overlap = len(np.intersect1d(tokens_a, tokens_b, assume_unique=True))
                if (
                    overlap * threshold.denominator
                    >= (size_a + size_b - overlap) * threshold.numerator
                ):
                    yield a, b

    return rows_to_batches(iter_matches(), _LINK_SCHEMA)


def _verified(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, bands: int
) -> DataFrame:
    """Filter candidate pairs to those that meet the threshold.

    Sets are hashed into ``bands``, and each tile holds the pairs between two bands. A tile receives each set it
    needs once, so a set is replicated at most once per pair and at most ``2 * bands`` times.
    """
    tiled_df = pairs.withColumn(
        "tile",
        expr(f"pmod(xxhash64(a), {bands}) * {bands} + pmod(xxhash64(b), {bands})"),
    )
    tile_nodes_df = tiled_df.selectExpr(
        "tile", "explode(array(a, b)) AS node"
    ).distinct()
    return (
        union_all(
            [
                tiled_df,
                lookup(tile_nodes_df, sets, "node").withColumnRenamed("node", "a"),
            ]
        )
        .repartition("tile")
        .sortWithinPartitions("tile", col("b").isNotNull())
        .select("tile", "a", "b", "size", "tokens")
        .mapInArrow(
            partial(_verify_pairs, threshold=threshold), from_arrow_schema(_LINK_SCHEMA)
        )
    )


def _unresolved_signatures(entries_df: DataFrame, hub_score: Column) -> DataFrame:
    """Return statistics for the signatures that span multiple groups and can therefore still produce an edge.

    ``hub`` is the set with the highest ``hub_score``, ``main`` is the largest group, and ``outsiders`` counts
    the sets outside that group.
    """
    group_stats_df = entries_df.groupBy("signature", "group").agg(
        count("*").alias("members"),
        max_by("node", hub_score).alias("hub"),
        F.max(hub_score).alias("merit"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
    )
    signature_stats_df = group_stats_df.groupBy("signature").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        max_by("group", "members").alias("main"),
        max_by("hub", "merit").alias("hub"),
        max_by("group", "merit").alias("hub_group"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
    )
    return signature_stats_df.where("outsiders > 0")


def _hub_pairs(entries_df: DataFrame) -> DataFrame:
    """Pair each set with the hub outside its group that shares the most signatures with it."""
    shared_counts_df = (
        entries_df.where("group != hub_group").groupBy("node", "hub").count()
    )
    return shared_counts_df.groupBy(col("node").alias("a")).agg(
        max_by("hub", "count").alias("b")
    )


def _remaining_pairs(entries_df: DataFrame) -> DataFrame:
    """Return all cross-group candidate pairs. At least one side is always outside the signature's largest group."""
    entries_df = entries_df.withColumn("slices", ceil(col("members") / _SLICE_SETS))
    replicated_df = entries_df.where("group != main").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    salted_df = entries_df.withColumn("slice", expr("pmod(xxhash64(node), slices)"))
    return (
        replicated_df.alias("x")
        .join(salted_df.alias("y"), ["signature", "slice"])
        .where(
            "(y.group = y.main OR x.group < y.group) AND x.size <= y.reach AND y.size <= x.reach"
        )
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
        .distinct()
    )


def _find_spanning_links(
    sets: DataFrame, prefix_filter: PrefixFilter, materialize: Store
) -> DataFrame:
    """Return verified edges ``(a, b)`` that yield the same connected components as the full similarity graph.

    A large cluster of near-duplicates would produce a quadratic number of candidates. To avoid this, each set is
    first compared with a single hub, repeating while that substantially reduces the candidates. Of the remaining
    pairs, only those that span different groups are verified.
    """
    entries_df = materialize(sets.mapInArrow(prefix_filter.entries, _ENTRY_SCHEMA))
    entry_cols = entries_df.columns
    comparison_budget = entries_df.count()
    token_bytes = sets.agg(F.sum(length("tokens"))).first()[0] or 0
    bands = token_bytes // _BAND_BYTES + 4 * math.isqrt(
        get_shuffle_partitions(sets.sparkSession)
    )
    verify = partial(
        _verified, sets=sets, threshold=prefix_filter.threshold, bands=bands
    )
    entries_df = entries_df.withColumn("group", col("node"))
    edge_dfs = []
    prev_comparisons = math.inf
    for iteration in itertools.count():
        stats_df = _unresolved_signatures(
            entries_df,
            xxhash64("node", lit(iteration)) if iteration else col("typicality"),
        )
        entries_df = materialize(
            lookup(entries_df, stats_df, "signature").where(
                "reach >= smallest AND size <= furthest"
            )
        )
        comparisons = (
            entries_df.where("group != main").agg(F.sum("members")).first()[0] or 0
        )
        if comparisons <= comparison_budget or comparisons > 0.75 * prev_comparisons:
            break
        edge_dfs.append(materialize(verify(materialize(_hub_pairs(entries_df)))))
        grouped_df = lookup(
            entries_df.select(entry_cols),
            checkpoint_rows(connected_components(union_all(edge_dfs))).hinted(),
            "node",
            "left",
        )
        entries_df = grouped_df.withColumn("group", coalesce("leader", "node")).drop(
            "leader"
        )
        prev_comparisons = comparisons
    return union_all(
        [*edge_dfs, materialize(verify(materialize(_remaining_pairs(entries_df))))]
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Groups documents connected, directly or transitively, by a Jaccard similarity of at least ``threshold``.

    Each document is represented as its set of ``width``-word shingles, with ASCII letters lowercased; a shorter
    text forms a single shingle. Shingles are compared by hash. Those with a document frequency up to about
    ``class_limits[0]`` are indexed individually, those up to the next limit in pairs, and so on. ``class_limits``
    and ``block_bytes`` affect only performance.

    Texts that are null or contain no words match nothing, and long texts are not truncated. Rows with a null or
    duplicate ``doc_id`` are processed like any other. Other columns are ignored, and empty input gives empty output.
    """

    threshold: float = 0.75
    width: int = 5
    class_limits: Sequence[int] = (64, 4096)
    block_bytes: int = 2**22

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def _grouped(self, documents_df: DataFrame) -> DataFrame:
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        prefix_filter = PrefixFilter(
            threshold, [(limit - 1).bit_length() for limit in self.class_limits]
        )
        with interim_tables(documents_df.sparkSession) as materialize:
            shingled_df = materialize(
                build_ordered_sets(
                    documents_df, self.width, threshold, self.block_bytes
                )
            )
            # Pick one representative for rows with identical sets, preferring a row that has the tokens.
            representative = expr(
                "coalesce(min(row) FILTER (WHERE tokens IS NOT NULL), min(row)) AS node"
            )
            nodes_df = materialize(
                shingled_df.where("size > 0")
                .groupBy("fingerprint")
                .agg(representative, F.min("doc_id").alias("first"))
            )
            sets_df = shingled_df.where("tokens IS NOT NULL").selectExpr(
                "row AS node", "size", "tokens"
            )
            edges_df = _find_spanning_links(
                materialize(sets_df.join(nodes_df, "node", "semi")),
                prefix_filter,
                materialize,
            )
            components_df = add_connected_components(
                nodes_df, edges_df, "first"
            ).select("fingerprint", "leader", "component_id")
            return stored(
                join_null_safe(
                    shingled_df.drop("tokens", "row"),
                    components_df,
                    ["fingerprint"],
                    "left",
                ).drop("fingerprint")
            )

    def groups(self, documents_df: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its group, if any."""
        grouped_df = self._grouped(documents_df)
        return grouped_df.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
        )

    def deduplicate(self, documents_df: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` (nulls last) in each group, preserving all columns."""
        join_keys = ["doc_id", "text_hash"]
        counts_df = (
            self._grouped(documents_df)
            .where("size > 0")
            .groupBy("leader", *join_keys)
            .count()
        )
        first_per_group_df = top_n_per_group(
            counts_df, ["leader"], [asc_nulls_last("doc_id"), "text_hash"], 1
        )
        ranked_df = join_null_safe(
            counts_df, first_per_group_df.select(*join_keys, "place"), join_keys, "left"
        )
        duplicates = ranked_df.where("place IS NULL OR count > 1").select(
            *join_keys, "place"
        )
        duplicates = checkpoint_rows(duplicates, repeated=count("place"))
        packed_df = documents_df.select(
            struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
        )
        deduped_df = join_null_safe(packed_df, duplicates.hinted(), join_keys, "anti")
        if duplicates.measures["repeated"]:
            exact_duplicates_df = join_null_safe(
                packed_df,
                duplicates.hinted(duplicates.frame.where("place = 1")),
                join_keys,
                "semi",
            )
            deduped_df = deduped_df.unionByName(
                exact_duplicates_df.dropDuplicates(join_keys)
            )
        return unpacked(deduped_df)
