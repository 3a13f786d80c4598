"""Detect near-duplicate embeddings with cross-polytope locality-sensitive hashing (LSH).

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular distance".
Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to the nearest
signed axis. Several hashes combine into its home bucket in each table, and the next nearest axes give additional
buckets to probe (multi-probe LSH). Two vectors are a candidate pair if either probes the other's home bucket.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    xxhash64,
)

from shelfmetrics.llm.arrays import mix64, run_offsets, rebatch_by_key
from shelfmetrics.llm.frames import interim_tables, stored, add_connected_components
from shelfmetrics.llm.vectors import (
    is_valid_embedding,
    to_list_array,
    to_matrix,
    unit_rows,
)
from shelfmetrics.operators.components import find_component_roots
from shelfmetrics.operators.joins import lookup

_VECTOR_BATCH_SIZE = 512
_MIN_ROTATION_DIM = 64

# Buckets per vector in the largest label group, chosen so that unrelated vectors rarely collide.
_BUCKETS_PER_VECTOR = 64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        upper, lower = columns.reshape(-1, 2, 2**level * n_columns).swapaxes(0, 1)
        columns = np.stack([upper + lower, upper - lower], axis=1)
    return columns.reshape(width, n_columns) / math.sqrt(width)


@dataclass(frozen=True)
class Hashing:
    """LSH parameters: ``tables`` hash tables of ``hashes`` hashes each, for vectors padded to ``width`` dimensions."""

    width: int
    hashes: int
    tables: int
    probes: int
    seed: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        n_vectors: int,
        threshold: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "Hashing":
        """Choose enough hashes to keep buckets sparse and enough tables to reach ``recall`` at the threshold."""
        width = max(_MIN_ROTATION_DIM, 2 ** (dimension - 1).bit_length())
        single_table = cls(
            width,
            math.ceil(math.log(_BUCKETS_PER_VECTOR * n_vectors, 2 * width)),
            1,
            probes,
            seed,
        )
        left, orthogonal = map(
            unit_rows, np.random.default_rng(seed).normal(size=(2, 1024, width))
        )
        orthogonal = unit_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        left = single_table.keys(left)[:, 0]
        right = single_table.keys(right)[:, 0]
        miss_rate = np.clip(
            1
            - (
                _probes_home_bucket(left, right) | _probes_home_bucket(right, left)
            ).mean(),
            0.01,
            0.999,
        )
        return replace(single_table, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per vector and table, most likely first. The first is the home bucket."""
        return np.stack(
            [self._table_keys(unit_vectors, table) for table in range(self.tables)],
            axis=1,
        ).view(np.int64)

    def _table_keys(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        keys = np.full((len(unit_vectors), 1), table + 1, np.uint64)
        costs = np.zeros((len(unit_vectors), 1))
        for sign_rounds in np.random.default_rng([self.seed, table]).choice(
            [-1.0, 1.0], (self.hashes, 3, self.width, 1)
        ):
            rotated = unit_vectors.T
            for signs in sign_rounds:
                rotated = hadamard_transform(signs * rotated)
            axes = np.argsort(-np.abs(rotated.T), axis=1, kind="stable")[
                :, : self.probes
            ]
            values = np.take_along_axis(rotated.T, axes, axis=1)
            vertices = (2 * axes + (values < 0)).astype(np.uint64)
            probe_costs = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            keys = (mix64(keys)[:, :, None] + vertices[:, None]).reshape(
                len(unit_vectors), -1
            )
            costs = (costs[:, :, None] + probe_costs[:, None]).reshape(
                len(unit_vectors), -1
            )
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            keys = np.take_along_axis(keys, best_indices, axis=1)
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return keys


def _probes_home_bucket(query_keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    return (query_keys == target_keys[:, :1]).any(axis=1)


def _add_bucket_keys(
    batches: Iterator[pa.RecordBatch], hashing: Hashing
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch.slice(start, _VECTOR_BATCH_SIZE)
            keys = hashing.keys(unit_rows(to_matrix(chunk["embedding"], hashing.width)))
            yield chunk.append_column(
                "keys", to_list_array(keys.reshape(len(chunk), -1))
            )


def _assign_tiles(
    nodes_df: DataFrame, hashing: Hashing, tile_vectors: int
) -> DataFrame:
    """Assign nodes to tiles, each pairing a slice of a bucket's targets (``hosts``) with one of its queries (``visits``)."""
    entries_df = nodes_df.select(
        "node", "label", size("embedding").alias("dimension"), posexplode("keys")
    ).select(
        "node",
        xxhash64("label", "dimension", "col").alias("bucket"),
        expr(f"pos DIV {hashing.probes}").alias("table"),
        (col("pos") % hashing.probes == 0).alias("home"),
    )
    bucket_counts_df = entries_df.groupBy("bucket").agg(
        count_if("home").alias("homes"), count("*").alias("all")
    )
    grid_sizes_df = bucket_counts_df.where("homes > 0 AND all > 1").selectExpr(
        "bucket",
        f"ceil(homes / {tile_vectors}) AS rows",
        f"ceil(all / {tile_vectors}) AS columns",
    )
    column_tiles_sql = "transform(sequence(0, rows - 1), each -> struct(each AS row, own_column AS column))"
    row_tiles_sql = "transform(sequence(0, columns - 1), each -> struct(own_row AS row, each AS column))"
    return (
        lookup(entries_df, grid_sizes_df, "bucket")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), rows) AS own_row",
            "pmod(xxhash64(node), columns) AS own_column",
        )
        .selectExpr(
            "*",
            f"inline(if(home, array_union({column_tiles_sql}, {row_tiles_sql}), {column_tiles_sql}))",
        )
        .selectExpr(
            "xxhash64(bucket, row, column) AS tile",
            "node",
            "table",
            "home AND row = own_row AS hosts",
            "column = own_column AS visits",
        )
    )


def _deduplicate_pairs(
    keys: np.ndarray,
    nodes: np.ndarray,
    table: int,
    query_idx: np.ndarray,
    target_idx: np.ndarray,
) -> tuple:
    """Keep each pair only in the first table where it is a candidate, and in only one direction."""
    for table_idx in range(table + 1):
        query_keys = keys[query_idx, table_idx]
        target_keys = keys[target_idx, table_idx]
        if table_idx < table:
            keep_mask = ~(
                _probes_home_bucket(query_keys, target_keys)
                | _probes_home_bucket(target_keys, query_keys)
            )
        else:
            keep_mask = (nodes[query_idx] < nodes[target_idx]) | ~_probes_home_bucket(
                target_keys, query_keys
            )
        query_idx = query_idx[keep_mask]
        target_idx = target_idx[keep_mask]
        if not len(target_idx):
            break
    return query_idx, target_idx


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], hashing: Hashing, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs, emitting only a link count and component root (``leader``) per node."""
    for batch in rebatch_by_key(batches, "tile"):
        unit_vectors = unit_rows(to_matrix(batch["embedding"]))
        keys = (
            batch["keys"].flatten().to_numpy().reshape(len(batch), hashing.tables, -1)
        )
        tiles, tables, nodes, copy_counts, is_target, is_query = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("tile", "table", "node", "copies", "hosts", "visits")
        )
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise(run_offsets(tiles).tolist()):
            query_idx = start + np.flatnonzero(is_query[start:end])
            target_idx = start + np.flatnonzero(is_target[start:end])
            matches = np.nonzero(
                (unit_vectors[query_idx] @ unit_vectors[target_idx].T >= threshold)
                & (query_idx[:, None] != target_idx)
            )
            if len(matches[0]):
                query_idx, target_idx = _deduplicate_pairs(
                    keys,
                    nodes,
                    tables[start],
                    query_idx[matches[0]],
                    target_idx[matches[1]],
                )
                np.add.at(link_counts, query_idx, copy_counts[target_idx])
                np.add.at(link_counts, target_idx, copy_counts[query_idx])
                roots[start:end] = start + find_component_roots(
                    query_idx - start, target_idx - start, end - start
                )
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "leader": nodes[roots]}
        ).filter(link_counts > 0)


def near_duplicates(
    embeddings_df: DataFrame,
    threshold: float,
    recall: float = 0.995,
    probes: int = 6,
    seed: int = 0,
    tile_vectors: int = 512,
) -> DataFrame:
    """Link vectors with the same ``label`` whose double-precision cosine similarity is at least ``threshold``.

    Pairs at the threshold are found with a probability of about ``recall`` regardless of input size, closer pairs
    with higher probability, and exact duplicates always. Skewed buckets are split into tiles and checked in full.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id``
    (smallest id in the connected component) and ``kept`` (whether that id is the row's own). Rows with a null id or
    label, or whose ``embedding`` is null, empty, zero or contains a null or non-finite value, are never linked, nor
    are vectors of different lengths. Repeated rows count as exact duplicates. Other columns are ignored, and empty
    input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < probes <= _MIN_ROTATION_DIM):
        raise ValueError(
            f"threshold and recall must lie between 0 and 1, and probes from 1 to {_MIN_ROTATION_DIM}"
        )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & is_valid_embedding("embedding")
    )
    input_df = embeddings_df.select(col("vec_id").cast("long"), "label", "embedding")
    # Two 64-bit hashes form a 128-bit fingerprint for each distinct (label, embedding) pair.
    fingerprint_cols = {
        name: xxhash64(lit(name), "label", "embedding") for name in ("high", "low")
    }
    valid_df = input_df.where(is_valid).withColumns(fingerprint_cols)
    with interim_tables(embeddings_df.sparkSession) as materialize:
        label_stats_df = valid_df.groupBy("label").agg(
            count("*").alias("vectors"), F.max(size("embedding")).alias("length")
        )
        max_dimension, max_vectors = label_stats_df.agg(
            F.max("length"), F.max("vectors")
        ).first()
        hashing = Hashing.tuned(
            max_dimension or 1, max_vectors or 1, threshold, recall, probes, seed
        )
        distinct_df = valid_df.groupBy(*fingerprint_cols).agg(
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
            first("label").alias("label"),
            first("embedding").alias("embedding"),
        )
        add_keys = partial(_add_bucket_keys, hashing=hashing)
        keyed_df = distinct_df.mapInArrow(
            add_keys, f"{distinct_df.schema.toDDL()}, keys array<long>"
        )
        nodes_df = materialize(
            keyed_df.withColumn("node", monotonically_increasing_id())
        )

        payload_df = nodes_df.select("node", "copies", "embedding", "keys")
        tiles_df = lookup(
            _assign_tiles(nodes_df, hashing, tile_vectors), payload_df, "node"
        )
        verify_partition = partial(
            _verify_candidates, hashing=hashing, threshold=threshold
        )
        sorted_df = tiles_df.repartition("tile").sortWithinPartitions("tile", "node")
        matches_df = materialize(
            sorted_df.mapInArrow(verify_partition, "node long, links long, leader long")
        )

        edges_df = matches_df.selectExpr("node AS a", "leader AS b").distinct()
        link_counts_df = nodes_df.join(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        components_df = add_connected_components(link_counts_df, edges_df, "first")
        node_stats_df = components_df.selectExpr(
            *fingerprint_cols,
            "coalesce(links, 0) + copies - 1 AS n_links",
            "component_id",
        )
        linked_df = lookup(valid_df, node_stats_df, list(fingerprint_cols)).select(
            "vec_id", "n_links", "component_id"
        )
        invalid_df = input_df.where(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return stored(
            linked_df.unionByName(invalid_df).withColumn(
                "kept", col("vec_id").eqNullSafe(col("component_id"))
            )
        )
