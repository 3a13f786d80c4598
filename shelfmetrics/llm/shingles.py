"""Convert documents to sets of hashed word shingles, ordered by ascending corpus-wide frequency."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from shelfmetrics.llm.arrays import (
    to_binary_array,
    split_and_hash_words,
    mix64,
    lengths_to_offsets,
    rebatch_by_size,
    run_offsets,
)
from shelfmetrics.llm.exchange import (
    MESSAGE_SCHEMA,
    Replies,
    process_requests,
    build_requests,
    new_block_id,
    sum_by_group,
)
from shelfmetrics.llm.frames import select_id_and_text, total_text_bytes
from shelfmetrics.operators.joins import repartition_if_few_files

# A token is a shingle hash with its frequency level in the top bits; level n means it occurs in at most 2 ** n sets.
LEVEL_SHIFT = 58

_REQUEST_DTYPE = np.dtype(
    [("key", "<u8"), ("holder", "<u2"), ("further_holders", "<u2")]
)
_RESPONSE_DTYPE = np.dtype([("token", "<u8"), ("holder", "<u2")])
_SET_SCHEMA = "doc_id long, text_hash long, row long, size long, fingerprint binary, tokens binary"


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
    """
    word_hashes, word_indices, word_counts = split_and_hash_words(texts)
    # Zero-pad each text so that shingles never span two texts and short texts still fill one shingle.
    padded = np.insert(
        word_hashes[word_indices], np.repeat(np.cumsum(word_counts), width - 1), 0
    )
    shingles = padded[: len(padded) - width + 1]
    for shift in range(1, width):
        shingles = mix64(shingles) + padded[shift : shift + len(shingles)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    for start, count in zip(
        lengths_to_offsets(word_counts + width - 1).tolist(),
        shingle_counts.tolist(),
        strict=False,
    ):
        sorted_shingles = np.sort(shingles[start : start + count])
        yield sorted_shingles[run_offsets(sorted_shingles)[:-1]]


def _request_frequencies(
    batches: Iterator[pa.RecordBatch], width: int, owners: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one frequency request per distinct shingle in each block.

    Identical sets within a block are deduplicated first. Each request carries the index of the first
    row containing the shingle; the remaining rows are stored in the block's metadata.
    """
    for block_index, block in enumerate(rebatch_by_size(batches, "text", block_bytes)):
        shingle_sets = list(_shingle_sets(block["text"], width))
        fingerprints = list(map(xxhash.xxh3_128_digest, shingle_sets))
        distinct_rows = list(
            {fingerprint: row for row, fingerprint in enumerate(fingerprints)}.values()
        )
        set_sizes = np.array(list(map(len, shingle_sets)))
        shingles = np.concatenate([shingle_sets[row] for row in distinct_rows])
        sort_order = np.argsort(shingles)
        shingles = shingles[sort_order]
        row_indices = np.repeat(
            np.array(distinct_rows, np.uint16), set_sizes[distinct_rows]
        )[sort_order]
        group_offsets = run_offsets(shingles)
        first_rows = np.minimum.reduceat(row_indices, group_offsets[:-1])
        is_repeat = row_indices != np.repeat(first_rows, np.diff(group_offsets))
        yield from build_requests(
            new_block_id(block_index),
            np.rec.fromarrays(
                [shingles[group_offsets[:-1]], first_rows, np.diff(group_offsets) - 1],
                _REQUEST_DTYPE,
            ),
            owners,
            doc_ids=block["doc_id"].fill_null(0).to_numpy(),
            lacks_id=block["doc_id"].is_null().to_numpy(zero_copy_only=False),
            text_hashes=block["text_hash"].to_numpy(),
            sizes=set_sizes,
            fingerprints=np.frombuffer(b"".join(fingerprints), np.uint64),
            further_shingles=shingles[is_repeat],
            further_holders=row_indices[is_repeat],
        ).to_batches()


def _aggregate_frequencies(questions: np.ndarray) -> tuple[np.ndarray, list]:
    """Sum frequencies per shingle and return the token and row index for each request.

    Shingles that occur in only one set get token 0, meaning no token.
    """
    _, shingle_indices = np.unique(questions["key"], return_inverse=True)
    frequencies = sum_by_group(shingle_indices, questions["further_holders"] + 1.0)
    levels = np.ceil(np.log2(frequencies)).astype(np.uint64)[shingle_indices]
    tokens = levels << LEVEL_SHIFT | questions["key"] >> (64 - LEVEL_SHIFT)
    return (
        np.rec.fromarrays(
            [tokens * (levels > 0), questions["holder"]], _RESPONSE_DTYPE
        ),
        [],
    )


def _assemble_sets(messages: pa.Table, threshold: Fraction) -> pa.Table:
    replies = Replies(messages)
    metadata = replies.note()
    responses = replies.answers(_RESPONSE_DTYPE)
    set_sizes = metadata["sizes"]
    repeat_tokens = metadata["further_shingles"] >> (64 - LEVEL_SHIFT)
    repeat_tokens = responses["token"][
        np.searchsorted(responses["token"] % 2**LEVEL_SHIFT, repeat_tokens)
    ]
    tokens = np.concatenate([responses["token"], repeat_tokens])
    row_indices = np.concatenate([responses["holder"], metadata["further_holders"]])
    token_counts = np.bincount(row_indices, minlength=len(set_sizes))
    tokens = tokens[np.argsort(row_indices, kind="stable")]
    offsets = lengths_to_offsets(token_counts)
    token_sets = [None] * len(set_sizes)
    for row in np.flatnonzero(
        (token_counts > 0)
        & (token_counts * threshold.denominator >= set_sizes * threshold.numerator)
    ):
        token_sets[row] = np.sort(tokens[offsets[row] : offsets[row + 1]]).tobytes()
    return pa.table(
        {
            "doc_id": pa.array(metadata["doc_ids"], mask=metadata["lacks_id"]),
            "text_hash": metadata["text_hashes"],
            "row": messages["block"][0].as_py() << 16 | np.arange(len(set_sizes)),
            "size": set_sizes,
            "fingerprint": to_binary_array(
                metadata["fingerprints"], 2 * np.arange(len(set_sizes) + 1)
            ),
            "tokens": pa.array(token_sets, pa.binary()),
        }
    )


def build_ordered_sets(
    documents: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash``, unique ``row`` ID, ``size``, ``fingerprint`` and ``tokens``.

    ``tokens`` holds the shingles shared with at least one other set, as ascending 64-bit integers;
    unshared shingles cannot contribute to an intersection. It is null when the shared fraction of the
    set is below ``threshold``, since the set then cannot match any other. Among documents with
    identical sets, it may be null for all but one.
    """
    texts_df = select_id_and_text(documents, xxhash64("text").alias("text_hash"))
    owners = total_text_bytes(texts_df) // block_bytes + 1
    # Sort so that task retries produce the same blocks and duplicate texts are adjacent.
    sorted_df = repartition_if_few_files(texts_df, "doc_id").sortWithinPartitions(
        "text_hash", "doc_id"
    )
    emit_requests = partial(
        _request_frequencies, width=width, owners=owners, block_bytes=block_bytes
    )
    replies_df = process_requests(
        sorted_df.mapInArrow(emit_requests, MESSAGE_SCHEMA),
        _REQUEST_DTYPE,
        _aggregate_frequencies,
        needed="token",
    )
    return (
        replies_df.drop("figures")
        .groupBy("block")
        .applyInArrow(lambda messages: _assemble_sets(messages, threshold), _SET_SCHEMA)
    )
