"""Vectorized byte-pair encoding (BPE), with support for joining two encodings into that of the concatenated text.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own text
(Berglund and van der Merwe, "Formalizing BPE Tokenization"). So if re-encoding a window around a boundary
leaves its first and last tokens unchanged, the tokens outside the window are unchanged too.

Input texts are *pre-tokenized*: mapped to the model's alphabet, with a space after each word. The space is an
ordinary symbol, so a text can be split anywhere. A vocabulary with an end-of-word suffix merges it into the
preceding character before any other merge; otherwise it is never merged and is dropped at the end.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfmetrics.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    run_offsets,
)

ID = np.dtype("<u4")

# Each special token is represented by one Private Use Area character, which no byte-level model uses.
_SPECIAL_CODE_POINT_BASE = 0xE000


def lookup_ids(table: pa.Array, ids: pa.Array) -> pa.Array:
    """Look up each sequence of packed ids in ``table`` and concatenate the matching entries."""
    packed, offsets = get_bytes_and_offsets(ids)
    data, entry_offsets = get_bytes_and_offsets(table.take(packed.view(ID)))
    return to_binary_array(data, entry_offsets[offsets // ID.itemsize])


@dataclass(frozen=True)
class Merges:
    """A BPE model.

    ``spelling`` holds the token string for each id. ``pairs`` and ``results`` are indexed by merge rank and hold
    each merge's two input ids, packed into one integer, and its output id.
    """

    spelling: pa.Array
    pairs: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, model: dict, special_ids: list[int]) -> "Merges":
        """Build from the ``model`` section of a ``tokenizers`` file. The space is assigned the last id."""
        suffix = model["end_of_word_suffix"]

        def normalize_token(token: str) -> str:
            return (
                f"{token.removesuffix(suffix)} "
                if suffix and token.endswith(suffix)
                else token
            )

        vocab = {
            normalize_token(token): token_id
            for token, token_id in model["vocab"].items()
        }
        vocab |= {
            chr(_SPECIAL_CODE_POINT_BASE + index): token_id
            for index, token_id in enumerate(special_ids)
        }
        vocab[" "] = max(vocab.values()) + 1
        merges = [(token[0], " ") for token in vocab if token[1:] == " "]
        merges += [
            (normalize_token(left), normalize_token(right))
            for left, right in model["merges"]
        ]
        left_ids, right_ids, results = (
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], int)
            .reshape(-1, 3)
            .T
        )
        creation_rank = np.full(vocab[" "] + 1, -1)
        creation_rank[results] = np.arange(len(merges))
        if (
            np.maximum(creation_rank[left_ids], creation_rank[right_ids])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        id_to_token = {token_id: token for token, token_id in vocab.items()}
        return cls(
            pa.array(
                [
                    id_to_token.get(token_id, "")
                    for token_id in range(len(creation_rank))
                ]
            ),
            left_ids << 32 | right_ids,
            results,
        )

    @property
    def space(self) -> int:
        """The token id of an unmerged space."""
        return len(self.spelling) - 1

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _id_of_character(self) -> np.ndarray:
        code_point_to_id = {
            ord(token): token_id
            for token_id, token in enumerate(self.spelling.to_pylist())
            if len(token) == 1
        }
        table = np.zeros(max(code_point_to_id) + 1, np.int64)
        table[list(code_point_to_id)] = list(code_point_to_id.values())
        return table

    def _ranks_of(self, ids: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return the rank of merging each token with the next in its text, or ``len(self.pairs)`` if no merge applies."""
        ranks = np.full(len(ids), len(self.pairs))
        pair_ranks = self._ranks.get_indexer(ids[:-1] << 32 | ids[1:])
        np.copyto(
            ranks[:-1],
            pair_ranks,
            where=(pair_ranks >= 0) & (text_idx[:-1] == text_idx[1:]),
        )
        return ranks

    def merged(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Each pass applies the lowest-ranked applicable merge in every text."""
        code_points = np.frombuffer(
            get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        ids = self._id_of_character[code_points]
        text_idx = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
        finished = [(ids[:0], text_idx[:0])]
        while len(ids):
            ranks = self._ranks_of(ids, text_idx)
            text_offsets = run_offsets(text_idx)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, text_offsets[:-1]), np.diff(text_offsets)
            )
            is_active = min_ranks < len(self.pairs)
            finished.append((ids[~is_active], text_idx[~is_active]))
            merge_idx = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run of identical tokens, so merge every other pair starting from the left.
            run_bounds = run_offsets(merge_idx - np.arange(len(merge_idx)))
            merge_idx = merge_idx[
                (merge_idx - np.repeat(merge_idx[run_bounds[:-1]], np.diff(run_bounds)))
                % 2
                == 0
            ]
            ids[merge_idx], is_active[merge_idx + 1] = (
                self.results[ranks[merge_idx]],
                False,
            )
            ids = ids[is_active]
            text_idx = text_idx[is_active]
        ids, text_idx = map(np.concatenate, zip(*finished, strict=True))
        ordered_ids = ids[np.argsort(text_idx, kind="stable")].astype(ID)
        return to_binary_array(
            ordered_ids, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
        )

    def joined(
        self, left_encodings: list[bytes], right_encodings: list[bytes]
    ) -> list[bytes]:
        """Join each pair of encodings into the encoding of the concatenated text.

        A window around the boundary is re-encoded, doubling in size until the tokens at both ends are unchanged.
        """
        results, pending = [b""] * len(left_encodings), list(range(len(left_encodings)))
        id_bytes, radius_bytes = ID.itemsize, 2 * ID.itemsize
        while pending:
            windows = [
                left_encodings[i][-radius_bytes:] + right_encodings[i][:radius_bytes]
                for i in pending
            ]
            reencoded = self.merged(
                lookup_ids(self.spelling, pa.array(windows, pa.binary())).view(
                    pa.string()
                )
            )
            attempted, pending = pending, []
            for i, old, new in zip(
                attempted, windows, reencoded.to_pylist(), strict=True
            ):
                prefix = left_encodings[i][:-radius_bytes]
                suffix = right_encodings[i][radius_bytes:]
                if (not prefix or old[:id_bytes] == new[:id_bytes]) and (
                    not suffix or old[-id_bytes:] == new[-id_bytes:]
                ):
                    results[i] = prefix + new + suffix
                else:
                    pending.append(i)
            radius_bytes *= 2
        return results

    def encoded(self, texts: pa.Array, leaf_chars: int) -> pa.Array:
        """Encode like ``merged``, but recursively halve texts longer than ``leaf_chars`` and rejoin them level by level."""
        is_long = pc.greater(pc.utf8_length(texts), leaf_chars)
        ids = self.merged(pc.if_else(is_long, "", texts))
        if not is_long.true_count:
            return ids
        halves = [
            half
            for text in texts.filter(is_long).to_pylist()
            for half in split_in_half(text)
        ]
        encoded_halves = self.encoded(pa.array(halves), leaf_chars).to_pylist()
        return pc.replace_with_mask(
            ids,
            is_long,
            pa.array(
                self.joined(encoded_halves[::2], encoded_halves[1::2]), pa.binary()
            ),
        )


def split_in_half(text: str) -> tuple[str, str]:
    """Split a text at its midpoint, ignoring word boundaries."""
    return text[: len(text) // 2], text[len(text) // 2 :]
