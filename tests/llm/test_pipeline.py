"""Tests that each corpus pipeline stage processes the full output of the previous stage."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shelfmetrics.llm.frames import stored
from shelfmetrics.llm.mixing import word_count
from shelfmetrics.llm.queries import build_source_mix
from tests.llm.support import (
    apply_random_edits,
    reference_token_ids,
    sample_rows,
    words_of,
)
from tests.support.results import rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(
    spark, sample, table, word_vocabulary
):
    documents = [tuple(row.values()) for row in sample_rows(sample, "documents")[:300]]
    original = next(row for row in documents if len(set(words_of(row[1]))) > 300)
    duplicates = [
        (9001, *original[1:]),
        (9002, apply_random_edits(random.Random(0), original[1], 4), *original[2:]),
        original,
    ]
    edge_cases = [
        (9003, None, None, None, None),
        (9004, "", "en", None, 0),
        (9005, "1 2 3", "en", "src1", 5),
    ]
    long_doc = (
        None,
        " ".join(row[1] for row in documents if row[2] == "en"),
        None,
        None,
        None,
    )
    input_df = table(
        [*documents, *duplicates, *edge_cases, long_doc],
        SCHEMA,
        "size score row copies",
    )
    stage_dfs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            stored(stage(spark, stage_dfs[-1] if stage_dfs else input_df, sample))
        )
    assert all(df.columns == input_df.columns for df in stage_dfs[:-1])
    outputs = [df.collect() for df in stage_dfs]
    identified, deduplicated, mixed = (
        Counter(row.doc_id for row in output) for output in outputs[:3]
    )

    assert identified.keys() >= {None, 9001, 9002} and not identified.keys() & {
        9003,
        9004,
        9005,
    }
    assert len(identified) > 290 and identified[original[0]] == 2
    assert (
        deduplicated[original[0]] == 1
        and not deduplicated.keys() & {9001, 9002}
        and len(deduplicated) > 250
    )
    assert mixed.keys() <= deduplicated.keys() and set(mixed.values()) == {1, 2}
    mix_plan_df = build_source_mix(stage_dfs[1], word_count("text")).decisions.where(
        "copies > 0"
    )
    assert mixed == dict(rows(mix_plan_df, "doc_id", "copies"))
    words_before, words_after = (
        sum(len(words_of(row.text)) for row in output) for output in outputs[1:3]
    )
    assert words_after == pytest.approx(
        1.5 * words_before, abs=len(words_of(long_doc[1]))
    )
    expected_tokens = Counter()
    packed_tokens = Counter()
    for row, ids in zip(
        outputs[2],
        reference_token_ids(word_vocabulary, [row.text for row in outputs[2]]),
        strict=True,
    ):
        expected_tokens[row.doc_id] += len(ids)
    for segment in outputs[3]:
        packed_tokens[segment.doc_id] += segment.length
    assert packed_tokens == expected_tokens


def test_empty_corpus_returns_no_rows(spark, table, tmp_path):
    table([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path)), "sequence_id") == []


def test_written_sequences_contain_mixed_documents_then_padding(
    spark, sample, table, tmp_path, word_vocabulary
):
    documents = [
        tuple((row | {"source": "web"}).values())
        for row in sample_rows(sample, "documents")[:80]
    ]
    table(documents, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.write_training_sequences(
        spark, str(tmp_path), str(tmp_path / "windows")
    )
    sequence_ids, lengths, packed = zip(
        *rows(
            spark.read.parquet(f"{tmp_path}/windows"), "sequence_id", "n_tokens", "ids"
        )
    )
    assert sequence_ids == tuple(range(len(sequence_ids))) and set(lengths[:-1]) == {
        4096
    } == {len(ids) // 4 for ids in packed}
    token_stream, padding = np.split(
        np.frombuffer(b"".join(packed), "<u4"), [sum(lengths)]
    )
    assert not padding.any()
    # With a single source, the sequences form a concatenation of whole documents.
    encoded_docs = {
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids(word_vocabulary, [row[1] for row in documents])
    }
    remaining = token_stream.tobytes()
    doc_counts = Counter()
    while remaining:
        document = max(filter(remaining.startswith, encoded_docs), key=len)
        remaining, doc_counts[document] = (
            remaining.removeprefix(document),
            doc_counts[document] + 1,
        )
    assert len(doc_counts) > 50 and set(doc_counts.values()) == {1, 2}
