"""Tests that token IDs are preserved exactly through the word cache, entropy coder and shard files."""

import io
import json
import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmetrics.llm import queries, tokens
from shelfmetrics.llm.rans import FrequencyTable
from shelfmetrics.llm.token_shards import (
    ShardReader,
    read_token_shards,
    write_token_shards,
)
from shelfmetrics.llm.tokens import Vocabulary
from tests.llm.support import reference_token_ids, sample_rows
from tests.support.results import rows

FRAGMENTS = [
    *" \n\t\r.,'<aZ7éÀíß×Σ\u0301\xa0\u2003\u3000\x85\x1c中😀",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def encoded(vocabulary, texts) -> list[list[int]]:
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = (
        np.split(ids, np.cumsum(lengths)[:-1])
        for _, ids, lengths in vocabulary.encode([batch])
    )
    return [ids.tolist() for chunk in chunks for ids in chunk]


@pytest.mark.parametrize("name", ["byte_vocabulary", "word_vocabulary"])
def test_per_word_encoding_matches_full_text_encoding(request, monkeypatch, name):
    monkeypatch.setattr(tokens, "_PORTION_BYTES", 50_000)
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 150_000)
    vocabulary = request.getfixturevalue(name)
    rng = np.random.default_rng(0)
    texts = [
        None,
        "",
        *("".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(20_000)),
    ]
    assert vocabulary.by_words
    assert encoded(vocabulary, texts) == reference_token_ids(vocabulary, texts)
    assert (
        encoded(vocabulary, [None, ""])
        == encoded(replace(vocabulary, by_words=False), [None, ""])
        == [[2], [2]]
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(
    byte_vocabulary, tmp_path
):
    definition = json.loads(byte_vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    vocabulary = Vocabulary.from_file(tmp_path / "spaced.json", 70_000)
    texts = ["one,\ntwo. three", "", "four"]
    assert not vocabulary.by_words
    assert encoded(vocabulary, texts) == reference_token_ids(vocabulary, texts)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 100_000), min_size=1),
    st.integers(1, 40),
    st.sampled_from([64, 256]),
)
def test_blocks_decode_in_batch_and_independently(pattern, repeats, block_tokens):
    ids = np.array(pattern * repeats, np.uint32)
    freq_table = FrequencyTable.of(ids)
    blocks = freq_table.encode(ids, block_tokens)
    raw_blocks = np.split(ids, range(block_tokens, len(ids), block_tokens))
    assert np.array_equal(
        np.concatenate(freq_table.decode(blocks, list(map(len, raw_blocks)))), ids
    )
    assert np.array_equal(
        freq_table.decode(blocks[-1:], [len(raw_blocks[-1])])[0], raw_blocks[-1]
    )


def test_compressed_size_is_close_to_entropy():
    ids = np.random.default_rng(0).zipf(1.2, 500_000) % 50_000
    counts = np.unique(ids, return_counts=True)[1]
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        sum(map(len, FrequencyTable.of(ids).encode(ids, 2**15))) < 1.02 * entropy_bytes
    )


def test_edge_case_rows_round_trip_in_sorted_order(
    spark, table, byte_vocabulary, tmp_path
):
    sorted_rows = [
        (None, "no id"),
        (-5, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, "long text. " * 300_000),
    ]
    sorted_rows += [(doc_id, f"text {doc_id}") for doc_id in [*range(4, 40), 2**62]]
    documents = table(sorted_rows[::-1], "doc_id long, text string", "tie ids start")
    manifest = write_token_shards(
        documents,
        tmp_path / "out",
        byte_vocabulary,
        shard_tokens=1000,
        block_tokens=1024,
    )
    expected = reference_token_ids(byte_vocabulary, [text for _, text in sorted_rows])
    actual = rows(
        read_token_shards(spark, tmp_path / "out", 50_000),
        "start",
        "doc_id",
        "n_tokens",
        "ids",
    )
    assert actual == [
        (start, doc_id, len(ids), np.array(ids, "<u4").tobytes())
        for start, (doc_id, _), ids in zip(
            accumulate(map(len, expected), initial=0),
            sorted_rows,
            expected,
            strict=False,
        )
    ]
    assert rows(manifest, "file", "n_bytes") == sorted(
        (p.name, p.stat().st_size) for p in tmp_path.glob("out/*.rans")
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents, tmp_path / "out", byte_vocabulary)


def test_empty_input_writes_no_shards(spark, table, byte_vocabulary, tmp_path):
    assert write_token_shards(
        table([], "doc_id long, text string"), tmp_path / "out", byte_vocabulary
    ).isEmpty()
    assert read_token_shards(spark, tmp_path / "out").isEmpty()


def test_corruption_is_detected_and_intact_blocks_stay_readable(
    table, byte_vocabulary, tmp_path
):
    text = " ".join(str(number % 7) for number in range(200))
    documents = table([(1, text)], "doc_id long, text string")
    write_token_shards(documents, tmp_path / "out", byte_vocabulary, block_tokens=128)
    content, (ids,) = next(
        tmp_path.glob("out/*.rans")
    ).read_bytes(), reference_token_ids(byte_vocabulary, [text])
    assert ShardReader(io.BytesIO(content)).ids(120, 140).tolist() == ids[120:140]
    for offset in range(0, len(content), 3):
        # Simulate corruption by flipping one bit.
        corrupted = io.BytesIO(
            content[:offset] + bytes([content[offset] ^ 16]) + content[offset + 1 :]
        )
        with pytest.raises(ValueError, match="damaged"):
            ShardReader(corrupted).ids(0, len(ids))
    assert ShardReader(io.BytesIO(content[:-9])).ids(0, 128).tolist() == ids[:128]


def test_sample_corpus_shard_index_matches_reference(spark, sample, byte_vocabulary):
    documents = sorted(sample_rows(sample, "documents"), key=lambda row: row["doc_id"])
    expected = reference_token_ids(byte_vocabulary, [row["text"] for row in documents])
    assert rows(queries.token_shard_index(spark, sample)) == [
        (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for row, start, ids in zip(
            documents, accumulate(map(len, expected), initial=0), expected, strict=False
        )
    ]
