"""Static range asymmetric numeral system (rANS) codec for token ids.

Ids are split into blocks that share a frequency table but are otherwise independent. Within a
block, the id at index `i` goes to lane `i % NUM_LANES`, and the lanes interleave their 32-bit words
in one stream. Each step is vectorised across all lanes of all blocks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PRECISION_BITS = 20
TOTAL_FREQUENCY = 1 << PRECISION_BITS
NUM_LANES = 64
WORD_BITS = 32
STATE_LOWER_BOUND = 1 << 31


@dataclass(frozen=True)
class EncodedBlock:
    """A block of encoded ids, with the lane states needed to decode it independently."""

    size: int
    states: np.ndarray
    words: np.ndarray


def build_frequency_table(ids: np.ndarray) -> np.ndarray:
    """Normalise id counts to sum to `TOTAL_FREQUENCY`, giving every observed id at least 1."""
    counts = np.bincount(ids)
    unallocated = TOTAL_FREQUENCY - np.count_nonzero(counts)
    if unallocated < 0:
        raise ValueError(f"a table holds at most {TOTAL_FREQUENCY} distinct ids")
    frequencies = counts * unallocated // len(ids) + (counts > 0)
    frequencies[counts.argmax()] += TOTAL_FREQUENCY - frequencies.sum()
    return frequencies


def encode_blocks(
    ids: np.ndarray, frequencies: np.ndarray, block_size: int
) -> list[EncodedBlock]:
    """Encode ids in blocks of `block_size`, a multiple of `NUM_LANES`. The last may be shorter."""
    num_blocks = -(-len(ids) // block_size)
    num_steps = -(-min(block_size, len(ids)) // NUM_LANES)
    # The padding symbol spans the full range, so encoding it leaves the state unchanged.
    freqs = np.append(frequencies, TOTAL_FREQUENCY).astype(np.uint64)
    cum_freqs = np.append(np.cumsum(frequencies) - frequencies, 0).astype(np.uint64)
    padded = np.full((num_blocks, num_steps, NUM_LANES), len(frequencies), np.int32)
    padded.ravel()[: len(ids)] = ids
    states = np.full((num_blocks, NUM_LANES), STATE_LOWER_BOUND, np.uint64)
    words = np.empty(padded.shape, np.uint32)
    emitted = np.empty(padded.shape, bool)
    for step in reversed(range(num_steps)):
        symbols = padded[:, step].astype(np.intp)
        freq = freqs[symbols]
        needs_renorm = states >> (63 - PRECISION_BITS) >= freq
        words[:, step], emitted[:, step] = states, needs_renorm
        quotient, remainder = np.divmod(
            states >> (needs_renorm * np.uint64(WORD_BITS)), freq
        )
        states = (quotient << PRECISION_BITS) + remainder + cum_freqs[symbols]
    return [
        EncodedBlock(
            min(block_size, len(ids) - i * block_size), states[i], words[i][emitted[i]]
        )
        for i in range(num_blocks)
    ]


def decode_blocks(
    blocks: Sequence[EncodedBlock], frequencies: np.ndarray
) -> list[np.ndarray]:
    """Decode any blocks that share a frequency table, returning one id array per block."""
    freqs = frequencies.astype(np.uint64)
    cum_freqs = np.cumsum(freqs) - freqs
    slot_to_symbol = np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))).repeat(
        frequencies
    )
    states = np.concatenate([block.states for block in blocks])
    words = np.concatenate([*(block.words for block in blocks), np.zeros(1, np.uint32)])
    cursors = np.cumsum([0, *(len(block.words) for block in blocks[:-1])])
    num_steps = -(-max(block.size for block in blocks) // NUM_LANES)
    ids = np.empty((len(blocks), num_steps, NUM_LANES), np.int32)
    for step in range(num_steps):
        slots = states & (TOTAL_FREQUENCY - 1)
        symbols = slot_to_symbol[slots.view(np.int64)].astype(np.intp)
        ids[:, step] = symbols.reshape(-1, NUM_LANES)
        states = (
            freqs[symbols] * (states >> PRECISION_BITS) + slots - cum_freqs[symbols]
        )
        # Renormalise lanes below the lower bound by reading their block's next words in lane
        # order. Lanes past the end of a short block decode garbage, which is truncated below.
        renorm_lanes = np.flatnonzero(states < STATE_LOWER_BOUND)
        num_read = np.bincount(renorm_lanes // NUM_LANES, minlength=len(blocks))
        cursors += num_read
        offsets = np.repeat(cursors - np.cumsum(num_read), num_read) + np.arange(
            len(renorm_lanes)
        )
        states[renorm_lanes] = states[renorm_lanes] << WORD_BITS | words.take(
            offsets, mode="clip"
        )
    return [ids[i].ravel()[: block.size] for i, block in enumerate(blocks)]
