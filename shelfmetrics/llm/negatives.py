"""Mine hard negatives for contrastive training: rows with a different label that score just below an anchor's positives.

Vectors are partitioned into *cells* by nearest reference direction, and each cell is split into blocks of bounded
size, so any amount of skew from duplicate vectors is tolerated. Anchors are shuffled to the blocks in batches.
The first pass probes one block of each anchor's home cell and uses the hits to raise the lower bounds of its score
windows. The second pass probes only the cells, and scores only the rows, whose score bounds (see ``angular``)
still overlap a window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmetrics.llm.angular import (
    UNBOUNDED,
    Block,
    top_k_per_window,
    compute_norms_and_angles,
    overlaps,
    fit_reference_directions,
    score_bounds,
)
from shelfmetrics.llm.arrays import rows_to_batches, each_row
from shelfmetrics.llm.frames import (
    Store,
    interim_tables,
    get_shuffle_partitions,
    stored,
)
from shelfmetrics.llm.vectors import to_list_array, to_matrix
from shelfmetrics.operators.joins import repartition_if_few_files

_INDEX_ROW_SCHEMA = (
    "row long, vec_id long, label long, is_anchor boolean, vector array<long>, "
    "norm double, angles array<float>, cell long"
)
_PACKED_BLOCK_SCHEMA = "cell long, block long, body binary"
_HIT_SCHEMA = pa.schema(dict.fromkeys(["row", "window", "vec_id", "score"], pa.int64()))


@dataclass(frozen=True)
class _CellStats:
    """Statistics for each non-empty cell: its id (``number``), block count (``blocks``), and min/max angle and norm."""

    number: np.ndarray
    blocks: np.ndarray
    least_angle: np.ndarray
    most_angle: np.ndarray
    least_norm: np.ndarray
    most_norm: np.ndarray

    def reached(self, anchors: Block) -> np.ndarray:
        """Return an anchor-by-cell mask of the cells that may have a row scoring within one of the anchor's windows."""
        anchor_angles = anchors.angles[:, self.number].astype(float)
        anchor_norms = anchors.norm[:, None]
        min_angle = np.maximum(
            anchor_angles - self.most_angle, self.least_angle - anchor_angles
        )
        max_angle = anchor_angles + self.most_angle
        bounds = score_bounds(
            min_angle,
            max_angle,
            (anchor_norms * self.least_norm, anchor_norms * self.most_norm),
            anchors.vector.shape[1],
        )
        return overlaps(bounds, anchors.lows[:, None], anchors.highs[:, None])


def _add_norms_and_angles(
    batches: Iterator[pa.RecordBatch], directions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = to_matrix(batch["vector"], directions.shape[1])
        norms, angles = compute_norms_and_angles(vectors, directions)
        passthrough_cols = {
            name: batch[name] for name in ("row", "vec_id", "label", "is_anchor")
        }
        derived_cols = {
            "norm": norms,
            "angles": to_list_array(angles),
            "cell": angles.argmin(axis=1),
        }
        yield pa.record_batch(
            {
                **passthrough_cols,
                "vector": to_list_array(vectors.astype(np.int64)),
                **derived_cols,
            }
        )


def _to_block(rows: pa.RecordBatch) -> Block:
    def column_to_numpy(name: str) -> np.ndarray:
        if name not in rows.column_names:
            return np.zeros((len(rows), 0), np.int64)
        if pa.types.is_list(rows[name].type):
            return rows[name].flatten().to_numpy().reshape(len(rows), -1)
        return rows[name].to_numpy()

    return Block(*map(column_to_numpy, Block.__annotations__))


def _pack_block(rows: pa.Table) -> pa.Table:
    (sorted_batch,) = rows.sort_by("vec_id").combine_chunks().to_batches()
    return (
        rows.select(["cell", "block"])
        .slice(0, 1)
        .append_column("body", [[_to_block(sorted_batch).packed()]])
    )


def _route_anchors(
    batches: Iterator[pa.RecordBatch], cells: _CellStats, only_home: bool
) -> Iterator[pa.RecordBatch]:
    """For each batch and cell, yield the serialised anchors that must probe the cell and the number of blocks to probe."""
    for batch in batches:
        anchors = _to_block(batch)
        probe_mask = (
            batch["cell"].to_numpy()[:, None] == cells.number
            if only_home
            else cells.reached(anchors)
        )
        for cell_index in np.flatnonzero(probe_mask.any(axis=0)):
            num_blocks = 1 if only_home else cells.blocks[cell_index]
            payload = anchors[probe_mask[:, cell_index]].packed()
            yield pa.record_batch(
                {
                    "cell": [cells.number[cell_index]],
                    "blocks": [num_blocks],
                    "body": [payload],
                }
            )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], same_label: bool, count: int
) -> Iterator[pa.RecordBatch]:
    """Stream anchor batches against each index block. The input must be sorted so each block precedes its anchors."""

    def generate_hits() -> Iterator[tuple]:
        for cell, is_probe, payload in each_row(batches, 1):
            if not is_probe:
                block = Block.unpacked(payload)
            else:
                yield from top_k_per_window(
                    Block.unpacked(payload), block, cell, same_label, count
                )

    return rows_to_batches(generate_hits(), _HIT_SCHEMA)


@dataclass(frozen=True)
class _Index:
    """The indexed ``rows`` with norms and angles, their serialised ``blocks``, and statistics for their ``cells``."""

    rows: DataFrame
    blocks: DataFrame
    cells: _CellStats

    def _visit(
        self, anchors: DataFrame, same_label: bool, count: int, only_home: bool
    ) -> DataFrame:
        route_fn = partial(_route_anchors, cells=self.cells, only_home=only_home)
        routed_df = anchors.mapInArrow(route_fn, "cell long, blocks long, body binary")
        probes_df = routed_df.selectExpr(
            "cell",
            "explode(sequence(0L, blocks - 1)) AS block",
            "body",
            "true AS visiting",
        )
        blocks_df = self.blocks.where("block = 0") if only_home else self.blocks
        hits_df = (
            probes_df.unionByName(blocks_df.withColumn("visiting", lit(False)))
            .repartition(get_shuffle_partitions(anchors.sparkSession), "cell", "block")
            .sortWithinPartitions("cell", "block", "visiting")
            .select("cell", "visiting", "body")
            .mapInArrow(
                partial(_search_blocks, same_label=same_label, count=count),
                from_arrow_schema(_HIT_SCHEMA),
            )
        )
        rank = row_number().over(
            Window.partitionBy("row", "window").orderBy(desc("score"), "vec_id")
        )
        return hits_df.withColumn("rank", rank).where(col("rank") <= count)

    def search(
        self, anchors: DataFrame, same_label: bool, count: int, store: Store
    ) -> DataFrame:
        """Return the ``vec_id``, ``score`` and ``rank`` of the top ``count`` hits per anchor ``row`` and score ``window``."""
        kth_hits_df = self._visit(anchors, same_label, count, only_home=True).where(
            col("rank") == count
        )
        lower_bounds_df = kth_hits_df.groupBy("row").agg(
            expr("map_from_entries(collect_list(struct(window, score))) AS floors")
        )
        tightened_lows = expr(
            "transform(lows, (low, window) -> coalesce(try_element_at(floors, bigint(window)), low))"
        )
        narrowed_df = (
            anchors.join(store(lower_bounds_df), "row", "left")
            .withColumn("lows", tightened_lows)
            .drop("floors")
        )
        return store(self._visit(narrowed_df, same_label, count, only_home=False))


@dataclass(frozen=True)
class NegativeMiner:
    """A hard negative miner, configured by selection criteria and index settings. Index settings do not affect results.

    Attributes:
        positives: The number of top-scoring rows with the same label to select per anchor.
        negatives: The number of top-scoring rows with a different label to select per positive.
        percent: The minimum and maximum score of a negative, as a percentage of the positive's score.
        scale: The quantisation scale. Each component x becomes the integer ``floor(scale * x)``.
        directions: The number of reference directions.
        sample_rows: The maximum number of rows sampled to fit the directions. All rows are indexed.
        block_components: The approximate total number of vector components that a task holds in memory at once.
    """

    positives: int = 5
    negatives: int = 3
    percent: tuple[int, int] = (50, 95)
    scale: int = 256
    directions: int = 16
    sample_rows: int = 4096
    block_components: int = 2**22

    def __post_init__(self) -> None:
        if (
            min(
                self.positives,
                self.negatives,
                self.directions,
                self.sample_rows,
                self.block_components,
            )
            < 1
        ):
            raise ValueError("all counts must be positive")
        if not 0 <= self.percent[0] <= self.percent[1] <= 100:
            raise ValueError("percent must ascend from 0 to 100")

    def _quantised(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        scaled_df = embeddings.select(
            *(col(name).cast("long") for name in ("vec_id", "label")),
            coalesce(is_anchor, lit(False)).alias("is_anchor"),
            transform(
                "embedding", lambda value: value.cast("double") * self.scale
            ).alias("vector"),
        ).dropna()
        # This also drops null and NaN components: a null makes the sum null, and Spark orders NaN above every number.
        norm_in_range = f"aggregate(vector, 0D, (sum, value) -> sum + pow(abs(value) + 1, 2)) < {UNBOUNDED}"
        quantised_df = scaled_df.where(norm_in_range).withColumn(
            "vector", transform("vector", lambda value: floor(value))
        )
        return quantised_df.withColumn("row", monotonically_increasing_id())

    def _index(self, rows: DataFrame, store: Store) -> _Index:
        row_count, dimension = rows.agg(
            F.count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        sample_df = rows.sample(
            min(1.0, self.sample_rows / max(row_count, 1)), seed=0
        ).limit(self.sample_rows)
        directions = fit_reference_directions(
            to_matrix(sample_df.select("vector").toArrow()["vector"], dimension),
            self.directions,
        )
        rows = store(
            repartition_if_few_files(rows, "row").mapInArrow(
                partial(_add_norms_and_angles, directions=directions), _INDEX_ROW_SCHEMA
            )
        )
        cell_angle = array_min("angles").cast("double")
        cell_stats_df = rows.groupBy("cell").agg(
            ceil(F.count("*") * (dimension + len(directions)) / self.block_components),
            *(
                agg_fn(column)
                for column in (cell_angle, "norm")
                for agg_fn in (F.min, F.max)
            ),
        )
        cells = _CellStats(
            *(column.to_numpy() for column in cell_stats_df.toArrow().columns)
        )
        blocks_per_cell = np.ones(len(directions), np.int64)
        blocks_per_cell[cells.number] = cells.blocks
        bucketed_df = rows.withColumn(
            "block", pmod(xxhash64("row"), lit(blocks_per_cell)[col("cell")])
        )
        return _Index(
            rows,
            store(
                bucketed_df.groupBy("cell", "block").applyInArrow(
                    _pack_block, _PACKED_BLOCK_SCHEMA
                )
            ),
            cells,
        )

    def _windows(self, positives_df: DataFrame) -> DataFrame:
        """Return each anchor's ranked positives with a score window for each. A missing positive gets an empty window."""
        grouped_df = positives_df.groupBy("row").agg(
            expr("sort_array(collect_list(struct(rank, vec_id, score))) AS found")
        )

        def window_bounds(round_fn: str, percent: int, default: int) -> Column:
            bound = f"bigint({round_fn}(CAST(get(found, window).score AS decimal(19)) * {percent} / 100))"
            return expr(
                f"transform(sequence(0, {self.positives - 1}), window -> coalesce({bound}, {default}))"
            )

        min_percent, max_percent = self.percent
        return grouped_df.withColumns(
            {
                "lows": window_bounds("ceil", min_percent, UNBOUNDED),
                "highs": window_bounds("floor", max_percent, -UNBOUNDED),
            }
        )

    def mine(self, embeddings: DataFrame, is_anchor: Column) -> DataFrame:
        """Return the exact (anchor, positive, negative) triplets for the rows that match ``is_anchor``.

        The input needs ``vec_id``, ``embedding`` and ``label``. The output has ``anchor_id``, ``positive_id``, the
        negative's 1-based ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. A score is the integer
        inner product with the anchor. Candidates are ranked by descending score, with ties broken by the smaller id.
        An anchor with too few candidates gets fewer triplets, or none.

        Rows are dropped if they have a null id, label or vector, a null or non-finite component, or a scaled norm
        of about 2 ** 31 or more, since their scores would overflow 64 bits. Zero and empty vectors score 0, and
        shorter vectors are zero-padded. Duplicate rows are kept and count as positives for each other.
        Other columns are ignored, and empty input gives no triplets.
        """
        with interim_tables(embeddings.sparkSession) as store:
            index = self._index(store(self._quantised(embeddings, is_anchor)), store)
            anchors_df = index.rows.where("is_anchor")
            unbounded_window = {
                "lows": array(lit(-UNBOUNDED)),
                "highs": array(lit(UNBOUNDED)),
            }
            positives_df = index.search(
                anchors_df.withColumns(unbounded_window), True, self.positives, store
            )
            queries_df = store(anchors_df.join(self._windows(positives_df), "row"))
            negatives_df = index.search(
                queries_df.drop("found"), False, self.negatives, store
            )
            triplets_df = negatives_df.join(
                queries_df.selectExpr("row", "vec_id AS anchor_id", "found"), "row"
            ).selectExpr(
                "anchor_id",
                "found[window].vec_id AS positive_id",
                "rank",
                "vec_id AS negative_id",
                "found[window].score AS positive_score",
                "score AS negative_score",
            )
            return stored(triplets_df)
