"""NumPy and Arrow helpers for use inside executor tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The shifts and multipliers of the SplitMix64 finalizer.
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finalizer."""
    for shift, multiplier in _SPLITMIX_STEPS:
        values = (values ^ (values >> shift)) * np.uint64(multiplier)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranks_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    offsets = run_offsets(values)
    return np.arange(len(values)) - np.repeat(offsets[:-1], np.diff(offsets))


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the inverse indices. Faster than ``np.unique`` for hash values."""
    # Replace the low bits with each element's index, so a plain sort almost always gives the argsort order.
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        return np.unique(hashes, return_inverse=True)
    offsets = run_offsets(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return sorted_hashes[offsets[:-1]], inverse.astype(np.intp)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary column. Nulls are treated as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, closing each batch with the row at which ``column`` reaches ``target_bytes``.

    Every row counts as at least 1/65,536 of the target, so that row indices fit in 16 bits.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(np.maximum(lengths, target_bytes // 2**16 + 1))
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + target_bytes - buffered_bytes
                    )
                ),
                len(batch),
            )
            buffer.append(batch.slice(start, end - start))
            buffered_bytes += offsets[end] - offsets[start]
            start = end
            if buffered_bytes >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group spans two batches. Groups must be of bounded size."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        last_group_start = run_offsets(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        remainder = [combined.slice(last_group_start)]
    yield from remainder


def each_row(
    batches: Iterable[pa.RecordBatch], rows_at_once: int = 256
) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting them in chunks of ``rows_at_once``."""
    for batch in batches:
        for start in range(0, len(batch), rows_at_once):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, rows_at_once).columns
                ),
                strict=True
            )


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, target_bytes: int = 2**22
) -> Iterator[pa.RecordBatch]:
    """Convert Python tuples to record batches of roughly ``target_bytes`` each."""

    def build_batch() -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*buffer, strict=True)], schema=schema
        )

    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) if isinstance(value, str | bytes) else 64 for value in row
        )
        if buffered_bytes >= target_bytes:
            yield build_batch()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch()


def split_and_hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase ASCII letters, split texts on ASCII whitespace and hash the words. Null texts have no words.

    Returns the 64-bit hashes of the distinct words, each word's index into those hashes, and the
    word count of each text.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    is_nonempty = pc.binary_length(word_lists.flatten()).to_numpy() > 0
    return (
        hashes,
        words.indices.to_numpy()[is_nonempty],
        np.diff(lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()]),
    )
