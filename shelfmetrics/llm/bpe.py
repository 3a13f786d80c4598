"""Distributed BPE encoding by tree concatenation, and decoding, matching the ``tokenizers`` library's output.

The library is only used for normalisation and pre-tokenization, once per distinct word. Merges are applied in
``merges``, which recursively splits long words in half. Long texts extend the same tree across the cluster:
they are split into parts that are encoded in separate tasks and then concatenated pairwise.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from shelfmetrics.llm.arrays import (
    rows_to_batches,
    to_binary_array,
    each_row,
    lengths_to_offsets,
    rebatch_by_size,
    get_bytes_and_offsets,
)
from shelfmetrics.llm.frames import (
    select_id_and_text,
    interim_tables,
    get_shuffle_partitions,
    stored,
)
from shelfmetrics.llm.merges import ID, Merges, split_in_half, lookup_ids
from shelfmetrics.llm.tokens import PLAIN_WORD, Vocabulary, byte_alphabet, word_offsets
from shelfmetrics.operators.joins import repartition_if_few_files

_PORTION_BYTES = 4 * 2**20
_MEMO_BYTES = 8 * 2**20
_LESSON_BYTES = 2**17

_PARTS = pa.schema(
    {"row": pa.int64(), "doc_id": pa.int64(), "part": pa.int64(), "text": pa.string()}
)
_ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.binary()})


@dataclass(frozen=True)
class Codec:
    """The components of a byte-level BPE tokenizer, serialised to the executors with each task.

    ``splitter`` is the tokenizer definition without its vocabulary, ``specials`` maps each special token to its
    internal representation, and ``readings`` holds the decoded bytes for each id, including the ``separator``.
    """

    splitter: str
    by_words: bool
    uncased: bool
    specials: dict[str, str]
    merges: Merges
    readings: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | os.PathLike) -> "Codec":
        """Load a ``tokenizers`` JSON file, ignoring padding and truncation. Unsupported models raise ``ValueError``."""
        vocabulary = Vocabulary.from_file(path, end_id=0)
        definition = json.loads(vocabulary.definition)
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        decoder = definition["decoder"]
        char_to_byte = {chr(code): byte for byte, code in enumerate(byte_alphabet())}
        if not (
            model["type"] == "BPE"
            and not any(
                model[option]
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and all(
                {char, char + (model["end_of_word_suffix"] or "")}
                <= model["vocab"].keys()
                for char in char_to_byte
            )
            and '"ByteLevel"' in json.dumps(definition["pre_tokenizer"])
            and (decoder is None or decoder["type"] == "ByteLevel")
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip", "normalized")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        merges = Merges.of(model, [token["id"] for token in added_tokens])
        id_to_token = {token_id: token for token, token_id in model["vocab"].items()}
        id_to_token |= {token["id"]: token["content"] for token in added_tokens}
        separator = b"" if decoder else b" "

        def decode_token(token: str) -> bytes:
            is_byte_level = decoder and all(char in char_to_byte for char in token)
            return (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            ) + separator

        return cls(
            json.dumps(
                definition
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            ),
            vocabulary.by_words,
            vocabulary.uncased,
            {
                token["content"]: merges.spelling[token["id"]].as_py()
                for token in added_tokens
            },
            merges,
            pa.array(
                [
                    decode_token(id_to_token[i]) if i in id_to_token else b""
                    for i in range(merges.space + 1)
                ]
            ),
            separator,
        )


class _PieceCache:
    """Memoise a function over distinct text pieces. Once the cache is full, only the earliest entries are retained."""

    def __init__(self, compute_fn: Callable[[pa.Array], pa.Array]):
        self._work_out = compute_fn
        self._pieces = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def mapped(
        self, data: np.ndarray, text_offsets: np.ndarray, piece_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated results for all pieces and the offset of each text within them."""
        n_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, to_binary_array(data, piece_offsets).view(pa.string())]
        ).dictionary_encode()
        uncached_batches = rebatch_by_size(
            [pa.record_batch({"piece": dict_array.dictionary[n_cached:]})],
            "piece",
            _LESSON_BYTES,
        )
        results = pa.concat_arrays(
            [
                self._results,
                *(self._work_out(batch["piece"]) for batch in uncached_batches),
            ]
        )
        n_retained = (
            np.searchsorted(
                get_bytes_and_offsets(dict_array.dictionary)[1]
                + get_bytes_and_offsets(results)[1],
                _MEMO_BYTES,
            )
            - 1
        )
        self._pieces, self._results = (
            dict_array.dictionary[:n_retained],
            results[:n_retained],
        )
        result_bytes, result_offsets = get_bytes_and_offsets(
            results.take(dict_array.indices[n_cached:])
        )
        return (
            result_bytes,
            result_offsets[np.searchsorted(piece_offsets, text_offsets)],
        )


class _Encoder:
    """Per-task encoder that pre-tokenizes texts and then applies the BPE merges."""

    def __init__(self, codec: Codec, leaf_chars: int):
        tokenizer = Tokenizer.from_str(codec.splitter)
        self._codec = codec
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        specials_longest_first = sorted(codec.specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, specials_longest_first)) or '(?!)'})"
        )
        self._spellings = _PieceCache(self._spell_pieces)
        self._ids = _PieceCache(partial(codec.merges.encoded, leaf_chars=leaf_chars))

    def _spell_piece(self, piece: str) -> bytes:
        words = []
        for index, segment in enumerate(self._special.split(piece)):
            if index % 2:
                words.append(self._codec.specials[segment])
            elif segment:
                words += map(itemgetter(0), self._split(self._normalize(segment)))
        return " ".join([*words, ""]).encode()

    def _spell_pieces(self, pieces: pa.Array) -> pa.Array:
        """Pre-tokenize pieces, using a vectorised fast path for plain words that the library would not split."""
        is_plain = pc.and_(
            pc.match_substring_regex(pieces, PLAIN_WORD), self._codec.by_words
        )
        words = pieces.filter(is_plain)
        other_pieces = pieces.filter(pc.invert(is_plain)).to_pylist()
        data, offsets = get_bytes_and_offsets(
            pc.utf8_lower(pc.ascii_ltrim(words, " ")) if self._codec.uncased else words
        )
        alphabet = pa.array(map(chr, byte_alphabet()), pa.string())
        words = pc.binary_join_element_wise(
            lookup_ids(alphabet, to_binary_array(data.astype(ID), offsets)), b"", b" "
        )
        pretokenized = pc.replace_with_mask(pieces.view(pa.binary()), is_plain, words)
        return pc.replace_with_mask(
            pretokenized,
            pc.invert(is_plain),
            pa.array(map(self._spell_piece, other_pieces), pa.binary()),
        )

    def spelt(self, texts: pa.Array) -> pa.Array:
        """Normalise and pre-tokenize texts, appending a space to each word."""
        data, offsets = get_bytes_and_offsets(texts)
        piece_offsets = (
            word_offsets(data, offsets) if self._codec.by_words else np.unique(offsets)
        )
        return to_binary_array(
            *self._spellings.mapped(data, offsets, piece_offsets)
        ).view(pa.string())

    def ids(self, pretokenized: pa.Array) -> pa.Array:
        """Encode pre-tokenized texts as packed token ids, still including the ids of unmerged spaces."""
        data, offsets = get_bytes_and_offsets(pretokenized)
        is_boundary = np.concatenate([[True], data == ord(" ")])
        is_boundary[offsets] = True
        return to_binary_array(
            *self._ids.mapped(data, offsets, np.flatnonzero(is_boundary))
        )


def _remove_space_ids(ids: pa.Array, codec: Codec) -> pa.Array:
    packed, offsets = get_bytes_and_offsets(ids)
    keep_mask = packed.view(ID) != codec.merges.space
    return to_binary_array(
        packed.view(ID)[keep_mask],
        lengths_to_offsets(keep_mask)[offsets // ID.itemsize],
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], codec: Codec, leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(codec, leaf_chars)
    for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
        ids = encoder.ids(encoder.spelt(batch["text"]))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": _remove_space_ids(ids, codec)}
        )


def _split_documents(
    batches: Iterator[pa.RecordBatch], codec: Codec, leaf_chars: int, part_chars: int
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(codec, leaf_chars)

    def iter_parts() -> Iterator[tuple]:
        for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
            pretokenized = batch.select(["row", "doc_id"]).append_column(
                "text", encoder.spelt(batch["text"])
            )
            for row_id, doc_id, text in each_row([pretokenized]):
                parts = [text]
                while len(parts[-1]) > part_chars:
                    parts = [half for part in parts for half in split_in_half(part)]
                yield from (
                    (row_id, doc_id, *indexed_part) for indexed_part in enumerate(parts)
                )

    return rows_to_batches(iter_parts(), _PARTS)


def _encode_parts(
    batches: Iterator[pa.RecordBatch], codec: Codec, leaf_chars: int
) -> Iterator[pa.RecordBatch]:
    encoder = _Encoder(codec, leaf_chars)
    for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
        yield batch.drop_columns("text").append_column(
            "ids", encoder.ids(batch["text"])
        )


def _concatenate_parts(
    batches: Iterator[pa.RecordBatch], codec: Codec
) -> Iterator[pa.RecordBatch]:
    def iter_documents() -> Iterator[tuple]:
        for (_, doc_id), parts in groupby(each_row(batches, 16), itemgetter(0, 1)):
            encoded_parts = [ids for *_, ids in parts]
            while len(encoded_parts) > 1:
                encoded_parts = codec.merges.joined(
                    encoded_parts[::2], encoded_parts[1::2]
                )
            yield doc_id, encoded_parts[0]

    for batch in rows_to_batches(iter_documents(), _ENCODED):
        yield batch.set_column(1, "ids", _remove_space_ids(batch["ids"], codec))


def encode(
    documents_df: DataFrame, codec: Codec, leaf_chars: int = 16, part_chars: int = 2**15
) -> DataFrame:
    """Encode each row's full ``text``, returning ``doc_id``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    No special tokens are added, but any that appear in the text are mapped to their ids. Words are recursively
    halved down to ``leaf_chars``. Texts longer than ``part_chars`` are halved down to that size and distributed
    across tasks; all others are encoded in the task that reads them. Neither setting affects the ids.

    Null or empty text produces no ids. Rows with a null or duplicate ``doc_id`` are encoded independently. Other
    columns are ignored, and empty input returns no rows.
    """
    if min(leaf_chars, part_chars) < 1:
        raise ValueError("leaves and parts must hold at least one character")
    spark = documents_df.sparkSession
    texts_df = select_id_and_text(documents_df)
    encoder_kwargs = {"codec": codec, "leaf_chars": leaf_chars}
    is_long = coalesce(octet_length("text") > part_chars, lit(False))
    with interim_tables(spark) as materialize:
        long_df = texts_df.where(is_long).withColumn(
            "row", monotonically_increasing_id()
        )
        parts_df = materialize(
            long_df.mapInArrow(
                partial(_split_documents, part_chars=part_chars, **encoder_kwargs),
                from_arrow_schema(_PARTS),
            )
        )
        encoded_long_df = stored(
            parts_df.repartition(get_shuffle_partitions(spark), "row", "part")
            .mapInArrow(
                partial(_encode_parts, **encoder_kwargs),
                "row long, doc_id long, part long, ids binary",
            )
            .repartition("row")
            .sortWithinPartitions("row", "part")
            .mapInArrow(
                partial(_concatenate_parts, codec=codec), from_arrow_schema(_ENCODED)
            )
        )
    short_df = repartition_if_few_files(texts_df.where(~is_long), "doc_id")
    encoded_short_df = stored(
        short_df.mapInArrow(
            partial(_encode_documents, **encoder_kwargs), from_arrow_schema(_ENCODED)
        )
    )
    return encoded_short_df.union(encoded_long_df).selectExpr(
        "doc_id", f"length(ids) DIV {ID.itemsize} AS n_tokens", "ids"
    )


def _decode(ids: pa.Array, token_bytes: pa.Array, separator: bytes) -> pa.Array:
    packed, offsets = get_bytes_and_offsets(ids)
    if (offsets % ID.itemsize).any():
        raise ValueError("ids must be whole 32-bit integers")
    clamped_ids = np.minimum(packed.view(ID), len(token_bytes) - 1)
    decoded = lookup_ids(
        token_bytes, to_binary_array(clamped_ids, offsets // ID.itemsize)
    )
    if separator:
        decoded = pc.binary_slice(decoded, 0, -len(separator))
    try:
        return decoded.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in decoded.to_pylist()]
        )


def decode(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``ids``, including special tokens, into a ``text`` column, replacing any existing column of that name.

    If the tokenizer has no decoder, tokens are joined with spaces. Null or empty ``ids`` decode to an empty string,
    out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD. All rows are preserved.
    """
    token_bytes = codec.readings
    separator = codec.separator

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode(ids, token_bytes, separator)

    return encoded_df.withColumn("text", decode_udf("ids"))
