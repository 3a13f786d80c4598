"""Tests that sequence packing preserves all tokens, fills each window and follows the target source proportions."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmetrics.llm import queries
from shelfmetrics.llm.packing import (
    DeficitRoundRobin,
    pack_documents,
    assemble_sequences,
)
from tests.llm.support import reference_token_ids, random_text, sample_rows
from tests.support.results import rows

SCHEMA = "doc_id long, text string, source string"


def window_lengths(segments) -> list[int]:
    """Return the length of each window, after asserting that its segments are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in rows(
        segments, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] and length > 0
        token_counts[sequence_id] += length
    assert list(token_counts) == list(range(len(token_counts)))
    return list(token_counts.values())


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.tuples(st.integers(1, 400), st.floats(0.001, 100)), min_size=1, max_size=12
    ),
    st.integers(3, 70),
    st.integers(1, 30),
)
def test_grants_are_contiguous_across_independent_runs(
    queues, window_size, windows_per_run
):
    schedule = DeficitRoundRobin(*map(np.array, zip(*queues, strict=True)), window_size)
    total_tokens = schedule.sizes.sum()
    queue_offsets = np.zeros(len(queues), int)
    num_windows = -(-total_tokens // window_size)
    for run_start in range(0, num_windows, windows_per_run):
        for queue, start, length, sequence, _ in schedule.grants(
            run_start, min(run_start + windows_per_run, num_windows)
        ):
            assert np.array_equal(start, queue_offsets[queue])
            queue_offsets[queue] += length
            assert queue_offsets.sum() == min(
                total_tokens, (sequence[0] + 1) * window_size
            )
            assert (
                np.abs(
                    next(schedule.entitlements([queue_offsets.sum()])) - queue_offsets
                ).max()
                <= 1 + len(queues) / 2
            )
    assert np.array_equal(queue_offsets, schedule.sizes)


def test_quantum_below_one_token_is_served_from_accumulated_deficit():
    schedule = DeficitRoundRobin(np.array([975, 25]), np.array([975.0, 25.0]), 10)
    grants = [
        grant
        for run_start in range(0, 100, 10)
        for grant in schedule.grants(run_start, run_start + 10)
    ]
    served_windows = [
        sequence[0] for queues, _, _, sequence, _ in grants if 1 in queues
    ]
    assert len(served_windows) == 25 and set(np.diff(served_windows)) <= {3, 4, 5}


def reference_round_robin(
    sizes: list[int], window_size: int, min_grant: int
) -> list[list[tuple[int, int]]]:
    """Return the (queue, token count) grants for each window, using quanta proportional to the queue sizes."""
    remaining = list(sizes)
    deficit = [0.0] * len(sizes)
    windows = []
    while any(remaining):
        capacity, granted = window_size, Counter()
        queue_order = [(len(windows) + n) % len(sizes) for n in range(len(sizes))]
        for queue in queue_order:
            deficit[queue] += window_size * sizes[queue] / sum(sizes)
            if min(deficit[queue], remaining[queue]) >= min(
                min_grant, remaining[queue]
            ):
                granted[queue] = min(int(deficit[queue]), remaining[queue], capacity)
                capacity -= granted[queue]
        while capacity:
            for queue in sorted(
                range(len(sizes)), key=lambda queue: granted[queue] - deficit[queue]
            ):
                extra_tokens = min(
                    max(min_grant - granted[queue], 1),
                    remaining[queue] - granted[queue],
                    capacity,
                )
                granted[queue], capacity = (
                    granted[queue] + extra_tokens,
                    capacity - extra_tokens,
                )
        for queue in queue_order:
            remaining[queue], deficit[queue] = (
                remaining[queue] - granted[queue],
                deficit[queue] - granted[queue],
            )
        windows.append(
            [(queue, granted[queue]) for queue in queue_order if granted[queue]]
        )
    return windows


@pytest.mark.parametrize("least", [1, 8, 30])
def test_schedule_matches_reference_deficit_round_robin(least):
    # Use a power-of-two total so that all quanta are exact in floating point.
    sizes = np.diff([0, *sorted(random.Random(least).sample(range(1, 4096), 20)), 8192])
    grants = DeficitRoundRobin(sizes, sizes.astype(float), 64, least).grants(0, 128)
    actual = [
        list(zip(queues, lengths, strict=True)) for queues, _, lengths, *_ in grants
    ]
    assert actual == reference_round_robin(sizes.tolist(), 64, least)


def test_many_sources_get_long_grants_with_bounded_deficits():
    sizes = np.random.default_rng(0).lognormal(8, 1, 1000).astype(int) + 1
    schedule = DeficitRoundRobin(sizes, sizes.astype(float), 4096, 256)
    queue_offsets = np.zeros(1000, int)
    lengths = []
    num_windows = -(-sizes.sum() // 4096)
    for run_start in range(0, num_windows, 256):
        for queue, start, length, *_ in schedule.grants(
            run_start, min(run_start + 256, num_windows)
        ):
            assert np.array_equal(start, queue_offsets[queue])
            queue_offsets[queue] += length
            lengths += length.tolist()
            assert (
                np.abs(
                    next(schedule.entitlements([queue_offsets.sum()])) - queue_offsets
                ).max()
                <= 2 * 256
            )
    assert (
        np.array_equal(queue_offsets, sizes)
        and np.median(lengths) == 256
        and np.mean(lengths) > 200
    )


def test_windows_follow_weights_until_a_source_is_exhausted(table, word_vocabulary):
    rng = random.Random(1)
    weights = {"a": 5, "b": 2, None: 1}
    documents_df = table(
        [(n, random_text(rng, 30), list(weights)[n % 3]) for n in range(90)], SCHEMA
    )
    segments = pack_documents(
        documents_df, word_vocabulary, 64, weights, windows_per_run=7
    ).toArrow()
    shares = defaultdict(Counter)
    for sequence_id, source, length in rows(
        segments, "sequence_id", "source", "length"
    ):
        shares[sequence_id][source] += length
    shares_before_exhaustion = [share for share in shares.values() if "a" in share][:-1]
    assert len(shares_before_exhaustion) > 50 and all(
        share == {"a": 40, "b": 16, None: 8} for share in shares_before_exhaustion
    )
    assert shares[len(shares) - 2] == {None: 64}
    assert rows(segments) == rows(
        pack_documents(
            documents_df.coalesce(1), word_vocabulary, 64, weights, windows_per_run=7
        )
    )
    with pytest.raises(ValueError, match="lack a positive weight"):
        pack_documents(documents_df, word_vocabulary, 64, {"a": 1})


def test_edge_case_rows_round_trip(table, word_vocabulary):
    documents = [
        (1, None, "a"),
        (2, "", None),
        (None, "no id", "a"),
        (3, "twice", "b"),
        (3, "twice", "b"),
    ]
    documents += [(4, random_text(random.Random(2), 20_000), "a"), (5, " \n ", "b")]
    packed_df = pack_documents(
        table(documents, SCHEMA, "row size queue ids position offset"),
        word_vocabulary,
        100,
    )
    segments = packed_df.toArrow()
    ids_by_document = defaultdict(list)
    windows = defaultdict(bytes)
    for *document_key, start, ids in rows(
        segments, "source", "queue_position", "doc_id", "start", "ids"
    ):
        assert start == len(ids_by_document[tuple(document_key)])
        ids_by_document[tuple(document_key)] += np.frombuffer(ids, "<u4").tolist()
    expected = zip(
        documents,
        reference_token_ids(word_vocabulary, [text for _, text, _ in documents]),
        strict=True,
    )
    assert Counter((key[2], *ids) for key, ids in ids_by_document.items()) == Counter(
        (row[0], *ids) for row, ids in expected
    )
    assert set(window_lengths(segments)[:-1]) == {100}
    for sequence_id, _, ids in rows(segments, "sequence_id", "offset", "ids"):
        windows[sequence_id] += ids
    assert (
        rows(assemble_sequences(packed_df, 100), "sequence_id", "ids")[:-1]
        == list(windows.items())[:-1]
    )


@pytest.mark.parametrize(("text", "padding"), [("a b", 7), ("a b c", 0)])
def test_partial_sequence_is_padded_unless_length_is_power_of_two(
    table, word_vocabulary, text, padding
):
    ((ids,),) = rows(
        assemble_sequences(
            pack_documents(table([(1, text, "a")], SCHEMA), word_vocabulary, 10),
            10,
            pad_id=300,
        ),
        "ids",
    )
    assert (
        np.frombuffer(ids, "<u4").tolist()
        == reference_token_ids(word_vocabulary, [text])[0] + [300] * padding
    )


def test_schedule_is_not_broadcast(table, word_vocabulary, capsys):
    pack_documents(table([(1, "a b", "a")], SCHEMA), word_vocabulary).explain()
    (join_strategy,) = re.findall(
        r"(\w+Join) \[queue_number\S* cell", capsys.readouterr().out
    )
    assert join_strategy == "SortMergeJoin"


def test_empty_input_returns_no_segments(table, word_vocabulary):
    assert pack_documents(table([], SCHEMA), word_vocabulary).isEmpty()


def test_sample_corpus_layout_preserves_all_tokens(spark, sample, word_vocabulary):
    texts = {row["doc_id"]: row["text"] for row in sample_rows(sample, "documents")}
    ids = dict(
        zip(texts, reference_token_ids(word_vocabulary, texts.values()), strict=True)
    )
    packed_counts = Counter()
    segments = queries.packing_layout(spark, sample).toArrow()
    for doc_id, start, length, checksum, doc_tokens, *_ in rows(segments):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids.items()
    }
    assert set(window_lengths(segments)[:-1]) == {4096}
