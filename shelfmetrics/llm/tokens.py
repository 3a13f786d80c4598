"""Encode texts as token ids with the ``tokenizers`` library, caching the ids of distinct words within each task."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfmetrics.llm.arrays import (
    to_binary_array,
    rebatch_by_size,
    get_bytes_and_offsets,
)

_PORTION_BYTES = 4 * 2**20
_MEMO_BYTES = 16 * 2**20

# Split pattern used by word-level vocabularies; it drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Two common normalizer and pre-tokenizer pipelines. Neither depends on context across ``word_offsets`` boundaries.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_CASED_STEPS = [{**_BYTE_LEVEL, "use_regex": True}]
_UNCASED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]

# Matches words that neither pipeline splits, so they can be passed directly to the model.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Leading bytes of ASCII and Unicode whitespace, and of special tokens.
_NON_WORD_START_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3<"


def _flatten_steps(definition: dict) -> list[dict]:
    stages = (definition["normalizer"], "normalizers"), (
        definition["pre_tokenizer"],
        "pretokenizers",
    )
    return [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    return _flatten_steps(definition) in (_CASED_STEPS, _UNCASED_STEPS) and all(
        re.fullmatch(r"<[^\s.,]+", token["content"])
        and not any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        for token in definition["added_tokens"]
    )


def byte_alphabet() -> np.ndarray:
    """Return the byte-to-Unicode mapping of byte-level models: visible bytes map to themselves, others to U+0100 onwards."""
    is_invisible = np.array(
        [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
    )
    return np.where(is_invisible, 255 + np.cumsum(is_invisible), np.arange(256)).astype(
        "<u2"
    )


def word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into words.

    Splits between texts, before the space that precedes a word, on both sides of a newline that precedes a word,
    and before a period or comma that follows a lowercase ASCII letter.
    """
    starts_word = np.ones(256, bool)
    starts_word[list(_NON_WORD_START_BYTES)] = False
    before, after = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(before)] = (
        (before == ord(" ")) | (before == ord("\n"))
    ) & starts_word[after]
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= is_boundary[: len(before)] & (before == ord("\n"))
    is_boundary[1:-1] |= (
        (before >= ord("a"))
        & (before <= ord("z"))
        & ((after == ord(".")) | (after == ord(",")))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and its end-of-document id, serialised to the executors with each task."""

    definition: str
    end_id: int
    id_type: str
    by_words: bool
    uncased: bool

    @classmethod
    def from_file(cls, path: str | os.PathLike, end_id: int) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file, disabling any configured padding or truncation."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_padding()
        tokenizer.no_truncation()
        definition = tokenizer.to_str()
        id_type = (
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        parsed = json.loads(definition)
        return cls(
            definition,
            end_id,
            id_type,
            _encodes_words_independently(parsed),
            _flatten_steps(parsed) == _UNCASED_STEPS,
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Rebatch and tokenise ``text``, yielding each batch, its concatenated token ids and its per-row token counts.

        A null or empty text encodes to just the end id.
        """
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        cache = _WordCache(self)
        for batch in rebatch_by_size(batches, "text", _PORTION_BYTES):
            data, text_offsets = get_bytes_and_offsets(batch["text"])
            boundaries = (
                word_offsets(data, text_offsets)
                if self.by_words
                else np.unique(text_offsets)
            )
            id_bytes, id_byte_offsets = get_bytes_and_offsets(
                cache.ids(to_binary_array(data, boundaries).view(pa.string()))
            )
            ids = id_bytes.view(self.id_type)
            row_offsets = (
                id_byte_offsets[np.searchsorted(boundaries, text_offsets)]
                // ids.itemsize
            )
            yield batch, np.insert(ids, row_offsets[1:], self.end_id), np.diff(
                row_offsets
            ) + 1


class _WordCache:
    """Per-task cache of token ids by word. When full, it keeps the earliest words, which tend to be the most common."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids(self, words: pa.Array) -> pa.Array:
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = dict_array.dictionary[len(self._words) :]
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._learn(new_words[start : start + 4096])
                    for start in range(0, len(new_words), 4096)
                ),
            ]
        )
        result = ids.take(dict_array.indices[len(self._words) :])
        n_cached = (
            np.searchsorted(
                get_bytes_and_offsets(dict_array.dictionary)[1]
                + get_bytes_and_offsets(ids)[1],
                _MEMO_BYTES,
            )
            - 1
        )
        self._words, self._ids = dict_array.dictionary[:n_cached], ids[:n_cached]
        return result

    def _learn(self, words: pa.Array) -> pa.Array:
        is_plain = (
            pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
            & self._vocabulary.by_words
        )
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, self._spelt(words.filter(is_plain))
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        for encoding in self._tokenizer.encode_batch_fast(
            words.filter(~is_plain).to_pylist(), add_special_tokens=False
        ):
            ids += encoding.ids
            offsets.append(len(ids))
        encoded_words = to_binary_array(
            np.array(ids, self._vocabulary.id_type), np.array(offsets)
        )
        return encoded_words.take(np.argsort(np.argsort(~is_plain, kind="stable")))

    def _spelt(self, plain_words: pa.Array) -> list[str]:
        """Return plain words as the normalizer and pre-tokenizer would output them."""
        if self._vocabulary.uncased:
            plain_words = pc.utf8_lower(pc.ascii_ltrim(plain_words, " "))
        data, offsets = get_bytes_and_offsets(plain_words)
        return (
            np.insert(byte_alphabet()[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
            .split(" ")[:-1]
        )
