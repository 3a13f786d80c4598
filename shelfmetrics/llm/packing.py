"""Pack documents into context windows that each contain the sources in their target proportions.

Each source is a queue of tokens, and each window is one round of deficit round-robin (Shreedhar and
Varghese): a queue is credited its share of the window, sends the tokens its deficit covers, and carries the
remainder over. Queue offsets can be computed directly from the number of tokens packed, so runs of windows
are scheduled in parallel, and each run starts with exactly the deficits left by the previous one.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    when,
    xxhash64,
)

from shelfmetrics.llm.arrays import (
    to_binary_array,
    each_row,
    lengths_to_offsets,
    rebatch_by_size,
    get_bytes_and_offsets,
)
from shelfmetrics.llm.frames import (
    collect_bounded,
    select_id_and_text,
    assign_queue_positions,
    get_shuffle_partitions,
    stored,
)
from shelfmetrics.llm.tokens import Vocabulary
from shelfmetrics.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    repartition_if_few_files,
)
from shelfmetrics.session import create_local_df

_TOKENISED_SCHEMA = "doc_id long, queue string, size long, digest long, ids binary"
_GRANT_SCHEMA = "queue_number long, granted_from long, granted long, sequence_id long, granted_at long"
_PIECE_SCHEMA = (
    "doc_id long, source string, queue_position long, doc_tokens long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)

# Bin size, in tokens, for the range join between documents and grants within a queue.
_RANGE_JOIN_BIN_TOKENS = 2048


@dataclass(frozen=True)
class DeficitRoundRobin:
    """A deficit round-robin scheduler over queues of the given sizes. An exhausted queue's share is redistributed.

    A queue accumulates deficit until it covers ``least`` tokens, or all of the queue's remaining tokens in the run.
    """

    sizes: np.ndarray
    weights: np.ndarray
    window: int
    least: int = 1

    def served(self, num_tokens: int) -> np.ndarray:
        """Return each queue's offset after ``num_tokens`` tokens are packed, using Sainte-Laguë apportionment."""

        def offsets_at(virtual_time: float) -> np.ndarray:
            return np.minimum(
                self.sizes, np.floor(self.weights * virtual_time + 0.5)
            ).astype(np.int64)

        low = 0.0
        high = float(((self.sizes + 1) / self.weights).max())
        while low < (mid := (low + high) / 2) < high:
            low, high = (
                (mid, high) if offsets_at(mid).sum() <= num_tokens else (low, mid)
            )
        base_offsets = offsets_at(low)
        return base_offsets + _allocate_in_order(
            offsets_at(high) - base_offsets, num_tokens - base_offsets.sum()
        )

    def entitlements(self, boundaries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each queue's exact fractional share of the tokens packed up to each boundary."""
        order = np.argsort(self.sizes / self.weights)
        finish_times = (self.sizes / self.weights)[order]
        weights = self.weights[order]
        tokens_at_finish = np.cumsum(self.sizes[order]) + finish_times * (
            np.cumsum(weights[::-1])[::-1] - weights
        )
        for virtual_time in np.interp(
            boundaries, [0, *tokens_at_finish], [0, *finish_times]
        ):
            yield np.minimum(self.sizes, self.weights * virtual_time)

    def grants(self, start_window: int, end_window: int) -> Iterator[np.ndarray]:
        """For each window in ``[start_window, end_window)``, yield the ``_GRANT_SCHEMA`` columns for the queues served."""
        boundaries = np.minimum(
            np.arange(start_window, end_window + 1) * self.window, self.sizes.sum()
        )
        offsets = self.served(boundaries[0])
        end_offsets = self.served(boundaries[-1])
        entitlements = self.entitlements(boundaries)
        credited = next(entitlements)
        deficit = credited - offsets
        for sequence_id, capacity, entitlement in zip(
            range(start_window, end_window),
            np.diff(boundaries),
            entitlements,
            strict=True,
        ):
            deficit = deficit + (entitlement - credited)
            credited = entitlement
            order = np.roll(np.arange(len(offsets)), -sequence_id)
            granted = np.clip(np.floor(deficit), 0, end_offsets - offsets).astype(
                np.int64
            )
            min_grant = np.minimum(self.least, end_offsets - offsets)
            granted[granted < min_grant] = 0
            granted[order] = _allocate_in_order(granted[order], capacity)
            # Fill leftover capacity from the queues with the largest remaining deficit, which may go negative.
            while spare_capacity := capacity - granted.sum():
                backlogged = np.flatnonzero(offsets + granted < end_offsets)
                by_deficit = backlogged[
                    np.argsort((granted - deficit)[backlogged], kind="stable")
                ]
                granted[by_deficit] += _allocate_in_order(
                    np.maximum(min_grant - granted, 1)[by_deficit], spare_capacity
                )
            order = order[granted[order] > 0]
            yield np.stack(
                [
                    order,
                    offsets[order],
                    granted[order],
                    np.full(len(order), sequence_id),
                    lengths_to_offsets(granted[order])[:-1],
                ]
            )
            offsets = offsets + granted
            deficit = deficit - granted


def _allocate_in_order(demands: np.ndarray, capacity: int) -> np.ndarray:
    return np.diff(np.minimum(lengths_to_offsets(demands), capacity))


def _tokenise(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    for batch, ids, lengths in vocabulary.encode(batches):
        offsets = lengths_to_offsets(lengths)
        digests = np.fromiter(
            map(xxhash.xxh3_64_intdigest, np.split(ids, offsets[1:-1])), np.uint64
        )
        columns = {
            "size": lengths,
            "digest": digests.view(np.int64),
            "ids": to_binary_array(ids, offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "queue": batch["queue"], **columns}
        )


def _generate_grants(
    batches: Iterator[pa.RecordBatch], schedule: DeficitRoundRobin
) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _GRANT_SCHEMA.split(",")]
    for start_window, end_window in each_row(batches):
        yield pa.record_batch(
            list(np.hstack(list(schedule.grants(start_window, end_window)))),
            names=column_names,
        )


def _explode_range_bins(start_col: str, length_col: str) -> Column:
    return expr(
        f"explode(sequence({start_col} DIV {_RANGE_JOIN_BIN_TOKENS}, ({start_col} + {length_col} - 1) DIV {_RANGE_JOIN_BIN_TOKENS}))"
    )


def _compute_piece_ranges(queued_df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Compute each document's ``pieces``: the overlaps between its range in the queue and the ranges granted to windows."""
    # Force a sort-merge join: Spark estimates the size of the grants from the small runs table and would broadcast them.
    grants_df = grants_df.withColumn(
        "cell", _explode_range_bins("granted_from", "granted")
    ).hint("merge")
    overlaps_df = (
        queued_df.withColumn("cell", _explode_range_bins("position", "size"))
        .join(grants_df, ["queue_number", "cell"])
        .withColumn("first", greatest("position", "granted_from"))
        .withColumn(
            "length", expr("least(position + size, granted_from + granted) - first")
        )
        .where(f"length > 0 AND first DIV {_RANGE_JOIN_BIN_TOKENS} = cell")
    )
    offset_expr = "granted_at + first - granted_from"
    piece = expr(
        f"struct(first - position AS start, length, sequence_id, {offset_expr} AS offset)"
    )
    return overlaps_df.groupBy("row", "position").agg(
        sort_array(collect_list(piece)).alias("pieces")
    )


def _slice_pieces(
    batches: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "ids", 2**22):
        pieces, parent_indices = batch["pieces"].flatten(), pc.list_parent_indices(
            batch["pieces"]
        )
        ids = get_bytes_and_offsets(batch["ids"])[0].view(id_type).astype("<u4")
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(parent_indices)
                    for name in ("doc_id", "source", "queue_position", "doc_tokens")
                },
                **{name: pieces.field(name) for name in pieces.type.names},
                "ids": to_binary_array(
                    ids, lengths_to_offsets(pieces.field("length").to_numpy())
                ),
            }
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    window: int = 4096,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
    windows_per_run: int = 256,
    max_sources: int = 100_000,
    min_grant: int | None = None,
) -> DataFrame:
    """Split all documents into pieces that completely fill every window except the last, in the target proportions.

    ``weights`` maps each ``source`` to a positive weight. It defaults to the source's token count, which gives
    every window the same mix. Within a source, documents are shuffled using ``seed``.

    A source whose share of a window is below ``min_grant`` (default: 1/16 of the window) is granted that many tokens
    in fewer windows. This limits document fragmentation regardless of the number of sources.

    Each piece has its document's ``doc_id``, ``source``, ``queue_position`` and ``doc_tokens``, its ``start`` and
    ``length`` in the document, its ``sequence_id`` and ``offset``, and its token ``ids`` as little-endian 32-bit integers.

    Null or empty text yields only the end-of-text token, and long text spans as many windows as needed. Null is a
    valid source. Rows with a null or duplicate id are all packed and can be distinguished by their queue
    position. Other columns are ignored, and empty input gives no pieces. Token counts per source are
    collected to the driver, so more than ``max_sources`` sources raise an error.
    """
    spark = documents.sparkSession
    texts_df = repartition_if_few_files(
        select_id_and_text(documents, col("source").cast("string").alias("queue")),
        "doc_id",
    )
    tokenised_df = texts_df.mapInArrow(
        partial(_tokenise, vocabulary=vocabulary), _TOKENISED_SCHEMA
    )
    tokenised_df = stored(tokenised_df.withColumn("row", monotonically_increasing_id()))
    sort_key = xxhash64(lit(seed), "doc_id", "digest")
    queued_df, totals_df = assign_queue_positions(
        tokenised_df.select("row", "queue", "size", sort_key.alias("ticket")), ["row"]
    )

    source_sizes = dict(collect_bounded(totals_df, max_sources, "sources"))
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = source_sizes if weights is None else weights
    if unweighted_sources := [
        source for source in sources if not weights.get(source, 0) > 0
    ]:
        raise ValueError(f"these sources lack a positive weight: {unweighted_sources}")
    sizes_and_weights = np.array(
        [source_sizes[source] for source in sources]
    ), np.array([weights[source] for source in sources], float)
    schedule = DeficitRoundRobin(
        *sizes_and_weights, window, min_grant or max(window // 16, 1)
    )

    num_windows = -(-sum(source_sizes.values()) // window)
    runs_df = spark.range(
        0,
        num_windows,
        windows_per_run,
        min(num_windows // windows_per_run + 1, get_shuffle_partitions(spark)),
    )
    runs_df = runs_df.select(
        "id", F.least(col("id") + windows_per_run, lit(num_windows)).alias("last")
    )
    queue_lookup_df = create_local_df(
        spark, enumerate(sources), "queue_number long, queue string"
    )
    piece_ranges_df = _compute_piece_ranges(
        join_null_safe(
            queued_df, broadcast_if_small(queue_lookup_df, len(sources)), ["queue"]
        ),
        runs_df.mapInArrow(partial(_generate_grants, schedule=schedule), _GRANT_SCHEMA),
    )
    joined_df = tokenised_df.join(piece_ranges_df, "row").selectExpr(
        "doc_id",
        "queue AS source",
        "position AS queue_position",
        "size AS doc_tokens",
        "pieces",
        "ids",
    )
    return joined_df.mapInArrow(
        partial(_slice_pieces, id_type=vocabulary.id_type), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with ``sequence_id``, ``n_tokens``, the pieces' start ``offsets``, and ``ids``.

    A short sequence is padded to the window size, unless its length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded_ids = rpad("ids", 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded_ids)
    )
