"""Approximate nearest neighbour search by Euclidean distance, using one robust-pruned graph per shard of vectors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    expr,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from shelfmetrics.llm.arrays import expand_ranges, ranks_in_runs, run_offsets
from shelfmetrics.llm.frames import stored
from shelfmetrics.llm.pruned_graph import SEARCH_BATCH_SIZE, Graph
from shelfmetrics.llm.vectors import is_valid_embedding, to_list_array, to_matrix
from shelfmetrics.operators.joins import checkpoint_rows
from shelfmetrics.operators.ordered import top_n_per_group
from shelfmetrics.sources.files import Location

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Coordinates, in units of a shard's extent, are clipped to this so that squared distances do not overflow float32.
_MAX_COORDINATE = 1e15

_MAX_TASKS = 2**16


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Drop invalid embeddings, deduplicate by ``vec_id`` and add a ``dimension`` column."""
    df = embeddings.select(col("vec_id").cast("long"), "embedding")
    df = df.where(col("vec_id").isNotNull() & is_valid_embedding("embedding"))
    deduplicated_df = df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return deduplicated_df.withColumn("dimension", size("embedding"))


def _rescale_to_float32(vectors: np.ndarray, shard_points: np.ndarray) -> np.ndarray:
    """Centre vectors on the shard's first point and scale by its extent, to minimise precision loss in float32."""
    extent = np.abs(shard_points - shard_points[0]).max() or 1.0
    return np.clip(
        (vectors - shard_points[0]) / extent, -_MAX_COORDINATE, _MAX_COORDINATE
    ).astype(np.float32)


def _build_shard(
    rows: pa.Table, degree: int, beam: int, alpha: float, seed: int
) -> pa.Table:
    """Build a shard's graph with one node per distinct vector: the medoid first, then the rest in seeded random order."""
    unique_vectors, node_ids = np.unique(
        to_matrix(rows["embedding"]), axis=0, return_inverse=True
    )
    points = _rescale_to_float32(unique_vectors, unique_vectors)
    medoid = np.linalg.norm(points - points.mean(axis=0), axis=1).argmin()
    order = np.random.default_rng(seed).permutation(len(unique_vectors))
    order = np.append(medoid, order[order != medoid])
    graph = Graph.build(
        _rescale_to_float32(unique_vectors[order], unique_vectors[order]),
        degree,
        beam,
        alpha,
    )
    node_ids = np.argsort(order)[node_ids]
    return rows.append_column("node", pa.array(node_ids)).append_column(
        "neighbours", to_list_array(graph.neighbours[node_ids])
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, count: int, beam: int
) -> pa.Table:
    """Run a beam search on the shard's graph, then rerank the candidate rows by exact distance."""
    results = [_NEIGHBOUR_SCHEMA.empty_table()]
    if not len(shard) or not len(queries):
        return results[0]
    queries = pa.Table.from_struct_array(pc.list_flatten(queries["queries"]))
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    ids = shard["vec_id"].to_numpy()
    node_offsets = run_offsets(shard["node"].to_numpy())
    nodes = shard.take(node_offsets[:-1])
    points = to_matrix(nodes["embedding"])
    query_vectors = to_matrix(queries["embedding"])
    query_ids = queries["vec_id"].to_numpy()
    graph = Graph(
        _rescale_to_float32(points, points),
        to_matrix(nodes["neighbours"]).astype(np.int32),
    )
    rescaled_queries = _rescale_to_float32(query_vectors, points)
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        beams = graph.search(rescaled_queries[start : start + SEARCH_BATCH_SIZE], beam)
        distances = np.array(
            [
                np.linalg.norm(points[beam_nodes] - query_vectors[start + i], axis=1)
                for i, beam_nodes in enumerate(beams)
            ]
        )
        query_indices = np.nonzero(beams >= 0)[0]
        node_ids = beams[beams >= 0]
        # A node's rows tie on distance, so only its smallest ids can make the top k. Take one extra for a self-match.
        candidate_counts = np.minimum(np.diff(node_offsets)[node_ids], count + 1)
        query_id = np.repeat(query_ids[start + query_indices], candidate_counts)
        score = np.repeat(distances[beams >= 0], candidate_counts)
        vec_id = ids[expand_ranges(node_offsets[node_ids], candidate_counts)]
        order = np.lexsort([vec_id, score, query_id])
        order = order[vec_id[order] != query_id[order]]
        top_k = order[ranks_in_runs(query_id[order]) < count]
        results.append(
            pa.table(
                [query_id[top_k], vec_id[top_k], score[top_k]], schema=_NEIGHBOUR_SCHEMA
            )
        )
    return pa.concat_tables(results)


def _partition_by_group(
    df: DataFrame, group_id: Column, count: int, *keys: str
) -> GroupedData:
    """Group rows with one partition per group. ``group_id`` starts at 0 in each dimension, with ``count`` groups in total.

    Groups are small but compute-heavy, so hash partitioning and adaptive query execution must not combine them.
    """
    num_partitions = min(max(count, 1), _MAX_TASKS)
    assigned_df = df.withColumn(
        "task", pmod(group_id + F.hash("dimension"), lit(num_partitions)).cast("int")
    )
    return assigned_df.repartitionById(num_partitions, "task").groupBy(
        "task", "dimension", *keys
    )


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with columns ``vec_id``, ``embedding``, ``dimension``, ``shard``, ``node`` and ``neighbours``.

    Indexed rows and queries are both dropped if the id is null or the vector is null, empty, zero or has a
    null or non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest vector.
    Other columns are ignored, and empty input gives empty results.
    """

    rows: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: Location | None = None,
        shard_vectors: int = 16_384,
        degree: int = 32,
        beam: int = 64,
        alpha: float = 1.2,
        seed: int = 0,
    ) -> "GraphIndex":
        """Index every vector and write the index to ``path``, or to the shared directory by default.

        Vectors are hash-partitioned by id into shards of about ``shard_vectors`` or fewer, so clusters and
        duplicate vectors do not cause skew. ``alpha`` relaxes the pruning, which keeps some long edges.
        """
        vectors_df = _select_valid_embeddings(embeddings)
        counts_df = embeddings.groupBy(size("embedding").alias("dimension")).count()
        counts_df = counts_df.select(
            "dimension", ceil(col("count") / shard_vectors).alias("shards")
        )
        shard_counts = checkpoint_rows(counts_df, total=F.sum("shards"))
        sharded_df = vectors_df.join(shard_counts.hinted(), "dimension").select(
            "vec_id",
            "embedding",
            "dimension",
            pmod(xxhash64(lit(seed), "vec_id"), "shards").alias("shard"),
        )
        index_df = _partition_by_group(
            sharded_df, col("shard"), shard_counts.measures["total"] or 0, "shard"
        ).applyInArrow(
            lambda rows: _build_shard(
                rows.drop_columns("task"), degree, beam, alpha, seed
            ),
            f"{sharded_df.schema.toDDL()}, node long, neighbours array<int>",
        )
        return cls(stored(index_df, path))

    def search(
        self,
        queries: DataFrame,
        count: int = 10,
        beam: int = 192,
        block_queries: int = 16_384,
    ) -> DataFrame:
        """Return each query's ``count`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Each block of queries is collected into one row and replicated to every shard of its dimension. The score is the
        exact distance in double precision, with ties broken by the smaller id. The row with the query's own id is excluded.
        """
        valid_queries = checkpoint_rows(_select_valid_embeddings(queries))
        num_blocks = valid_queries.rows // block_queries + 1
        counts_df = self.rows.groupBy("dimension").agg(
            (F.max("shard") + 1).alias("shards")
        )
        shard_counts = checkpoint_rows(counts_df, total=F.sum("shards"))
        query_blocks = (
            valid_queries.frame.groupBy(
                "dimension", pmod(xxhash64("vec_id"), lit(num_blocks)).alias("block")
            )
            .agg(collect_list(struct("vec_id", "embedding")).alias("queries"))
            .join(shard_counts.hinted(), "dimension")
            .withColumn("shard", expr("explode(sequence(0L, shards - 1))"))
        )
        graphs = self.rows.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1})) AS block"
        )
        group_id = col("shard") * num_blocks + col("block")
        num_groups = (shard_counts.measures["total"] or 0) * num_blocks
        graphs, query_blocks = (
            _partition_by_group(df, group_id, num_groups, "shard", "block")
            for df in (graphs, query_blocks)
        )
        candidates_df = graphs.cogroup(query_blocks).applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, count, max(beam, count + 1)
            ),
            "query_id long, vec_id long, score double",
        )
        nearest_df = top_n_per_group(
            candidates_df, ["query_id"], ["score", "vec_id"], count
        )
        return nearest_df.select(
            "query_id", col("place").alias("rank"), "vec_id", "score"
        )
