"""Static rANS (range asymmetric numeral systems) entropy coder with interleaved lanes.

Based on Duda, "Asymmetric numeral systems", and Giesen, "Interleaved entropy coders". A block's tokens are
distributed round-robin across ``LANES`` coders with 64-bit states, which share one stream of 32-bit words.
Blocks share only the frequency table, so each step is vectorized across all lanes of all blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfmetrics.llm.arrays import lengths_to_offsets, expand_ranges

LANES = 64

_STATE_LOWER_BOUND = 2**31
_STATE_BYTES = 8 * LANES


@dataclass(frozen=True)
class FrequencyTable:
    """Quantized token frequencies, stored as each id's number of slots out of ``2 ** precision``."""

    slots: np.ndarray
    precision: int

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        """Build a table that gives each observed id one slot and allocates the rest in proportion to the counts."""
        counts = np.bincount(ids)
        num_distinct = int(np.count_nonzero(counts))
        precision = max(16, num_distinct.bit_length() + 4)
        scaled_counts = np.diff(
            lengths_to_offsets(counts) * (2**precision - num_distinct) // len(ids)
        )
        return cls((scaled_counts + (counts > 0)).astype(np.uint64), precision)

    def encode(self, ids: np.ndarray, block_tokens: int) -> list[bytes]:
        """Encode ``ids`` in blocks of ``block_tokens``, which must be a multiple of ``LANES``.

        Each encoded block holds the final lane states followed by the word stream.
        """
        num_blocks = -(-len(ids) // block_tokens)
        num_steps = -(-min(len(ids), block_tokens) // LANES)
        # Pad the last block with a symbol of probability 1, which leaves the coder state unchanged.
        pad_symbol = len(self.slots)
        freqs = np.append(self.slots, np.uint64(2**self.precision))
        cum_freqs = (lengths_to_offsets(self.slots) % 2**self.precision).astype(
            np.uint64
        )
        padded_ids = np.full(
            (num_blocks, num_steps, LANES), pad_symbol, np.min_scalar_type(pad_symbol)
        )
        padded_ids.reshape(-1)[: len(ids)] = ids

        state = np.full((num_blocks, LANES), _STATE_LOWER_BOUND, "<u8")
        words = np.empty(padded_ids.shape, "<u4")
        emitted = np.empty(padded_ids.shape, bool)
        for step in reversed(range(num_steps)):
            symbol = padded_ids[:, step].astype(np.intp)
            freq = freqs[symbol]
            emitted[:, step] = needs_renorm = state >= freq << (63 - self.precision)
            words[:, step] = state
            quotient, remainder = np.divmod(
                state >> (needs_renorm * np.uint64(32)), freq
            )
            state = (quotient << self.precision) + remainder + cum_freqs[symbol]
        return [
            state[block].tobytes() + words[block][emitted[block]].tobytes()
            for block in range(num_blocks)
        ]

    def decode(
        self, blocks: Sequence[bytes], lengths: Sequence[int]
    ) -> list[np.ndarray]:
        """Decode any blocks encoded with this table, given the number of ids in each."""
        slot_to_symbol = np.repeat(
            np.arange(len(self.slots), dtype="<u4"), self.slots.astype(np.intp)
        )
        cum_freqs = lengths_to_offsets(self.slots).astype(np.uint64)
        state = np.concatenate([np.frombuffer(block, "<u8", LANES) for block in blocks])
        streams = [np.frombuffer(block, "<u4", offset=_STATE_BYTES) for block in blocks]
        read_offsets = lengths_to_offsets(list(map(len, streams)))[:-1]
        # Blocks are decoded in lockstep, so shorter ones read past their end; the extra output is discarded.
        words = np.concatenate([*streams, np.zeros(1, "<u4")])

        ids = np.empty((len(blocks), -(-max(lengths) // LANES), LANES), "<u4")
        for step in range(ids.shape[1]):
            slot = state & (2**self.precision - 1)
            symbol = slot_to_symbol[slot.view(np.int64)].astype(np.intp)
            ids[:, step] = symbol.reshape(-1, LANES)
            state = (
                self.slots[symbol] * (state >> self.precision)
                + slot
                - cum_freqs[symbol]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            read_counts = np.bincount(renorm_lanes // LANES, minlength=len(blocks))
            state[renorm_lanes] = state[renorm_lanes] << 32 | words.take(
                expand_ranges(read_offsets, read_counts), mode="clip"
            )
            read_offsets += read_counts
        return [
            block.reshape(-1)[:length]
            for block, length in zip(ids, lengths, strict=True)
        ]
