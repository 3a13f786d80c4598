"""Tests that BPE encoding and decoding match the tokenizers library exactly, however texts are split."""

import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmetrics.llm import queries
from shelfmetrics.llm.bpe import Codec, decode, encode
from shelfmetrics.llm.merges import Merges
from tests.llm.support import random_text, sample_rows
from tests.support.results import rows

SCHEMA = "doc_id long, text string"

# Synthetic texts where splitting at any position changes the tokens on both sides of the split.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's  <|endoftext|>I'LL say<|startoftext|><|endoftext|> <|endoftext| 12,345.6\r\n\nÉ É İß ΟΔΟΣ 가",
    "𠮷野家\x00  x</w> 🙂🙂🙂 " * 9,
    *("a" * length for length in (63, 64, 65, 1001)),
    "b" + "ab" * 700,
    "=" * 777 + "-" * 778 + " " * 300 + "!",
    "".join(random.Random(0).choices("etaoinshr", k=5000)),
    random_text(random.Random(1), 900),
]


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def both(request):
    path = queries.tokenizer_path(request.param)
    return Codec.from_file(path), Tokenizer.from_file(path)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_tokenize(
    tokenizer: Tokenizer, text: str | None
) -> tuple[int, bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return len(ids), packed(ids), tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aabeinst", min_size=1, max_size=90), min_size=1),
    st.integers(1, 20),
)
def test_recursive_splitting_matches_whole_word_encoding(both, words, leaf_chars):
    codec, tokenizer = both
    suffix = " " if tokenizer.model.end_of_word_suffix else ""
    actual = codec.merges.encoded(
        pa.array([word + suffix for word in words]), leaf_chars
    )
    assert actual.to_pylist() == [
        reference_tokenize(tokenizer, word)[1] for word in words
    ]


def test_merge_window_grows_only_while_boundary_tokens_change(both, monkeypatch):
    merges = both[0].merges
    original_merged = Merges.merged
    widths = []

    def measure_max_window(left: str, right: str) -> int:
        left_ids, right_ids, expected_ids = original_merged(
            merges, pa.array([left, right, left + right])
        ).to_pylist()
        widths.clear()
        assert merges.joined([left_ids], [right_ids]) == [expected_ids]
        return max(widths)

    monkeypatch.setattr(
        Merges,
        "merged",
        lambda self, texts: widths.append(len(str(texts[0])))
        or original_merged(self, texts),
    )
    assert (
        measure_max_window("information" * 99 + "inform", "ation" + "information" * 99)
        < 100
    )
    assert measure_max_window("a", "a" * 1000) > 500


@pytest.mark.parametrize(("leaf_chars", "part_chars"), [(3, 5), (16, 2**15)])
def test_encode_and_decode_match_reference_tokenizer(
    table, both, leaf_chars, part_chars
):
    codec, tokenizer = both
    result_df = decode(
        encode(
            table(enumerate(EDGE_CASE_TEXTS), SCHEMA), codec, leaf_chars, part_chars
        ),
        codec,
    )
    assert rows(result_df) == [
        (doc_id, *reference_tokenize(tokenizer, text))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_handles_null_ids_duplicates_long_texts_and_empty_input(table, both):
    codec, tokenizer = both
    long_word = "".join(random.Random(2).choices("etaoinshr", k=300_000))
    documents = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, long_word),
        (2, long_word),
        (3, "long text. " * 100_000),
    ]
    result_df = decode(
        encode(table(documents, SCHEMA, "row part ids n_tokens"), codec), codec
    )
    assert rows(result_df) == [
        (doc_id, *reference_tokenize(tokenizer, text)) for doc_id, text in documents
    ]
    assert decode(encode(table([], SCHEMA), codec), codec).isEmpty()


def test_decoding_arbitrary_ids_matches_reference_tokenizer(table, both):
    codec, tokenizer = both
    rng = random.Random(3)
    id_sequences = [
        [],
        [2**32 - 1, 5, 60_000],
        *(rng.choices(range(limit), k=40) for limit in (256, 1000, 50_300) * 9),
    ]
    df = table(
        [(-1, None), *enumerate(map(packed, id_sequences))],
        "n long, ids binary",
        "text",
    )
    expected = [
        (-1, ""),
        *enumerate(
            tokenizer.decode(ids, skip_special_tokens=False) for ids in id_sequences
        ),
    ]
    assert rows(decode(df, codec), "n", "text") == expected


def test_rejects_unsupported_models(both, tmp_path):
    definition = json.loads(both[1].to_str())
    definition["model"]["merges"].reverse()
    (tmp_path / "backwards.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="later merge"):
        Codec.from_file(tmp_path / "backwards.json")
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Codec.from_file(tmp_path / "random.json")


def test_sample_corpus_round_trip_matches_reference_tokenizer(spark, sample):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k"))
    expected = []
    for row in sample_rows(sample, "documents"):
        count, ids, text = reference_tokenize(tokenizer, row["text"])
        expected.append(
            (
                row["doc_id"],
                count,
                *(
                    hashlib.sha256(payload).hexdigest()
                    for payload in (ids, text.encode())
                ),
            )
        )
    assert rows(queries.bpe_round_trips(spark, sample)) == sorted(expected)
