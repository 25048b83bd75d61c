"""The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) with bit-sampling LSH.

At each step, a random walk emits the symbol at its pointer, then advances or stays according to a
random bit that depends on the step and the symbol. Walks over two sequences diverge at an edit and
stay aligned once they resynchronize. A small edit distance thus maps to a small Hamming distance,
so the sampled bits match with reasonable probability. More repetitions raise it to the target recall.
"""

from dataclasses import dataclass

import numpy as np

from gaugeflow.llm.texts import mix64

PADDING = np.uint64(0)
CALIBRATION_TRIALS = 200
REPETITIONS_PER_BATCH = 16
MAX_REPETITIONS = 1 << 14


@dataclass(frozen=True)
class Walks:
    """Independent random walks over fixed-length sequences, each with its sampled bit positions."""

    moves: np.ndarray
    sampled_steps: np.ndarray
    sampled_bits: np.ndarray

    @classmethod
    def draw(cls, length: int, key_bits: int, repetitions: range, seed: int) -> "Walks":
        """Generate one walk per repetition index, regardless of which other indices are requested."""

        def random_values(stream_id: int, count: int) -> np.ndarray:
            stream_seed = mix64(np.array([3 * seed + stream_id + 1], np.uint64))
            walk_seeds = mix64(stream_seed + np.array(repetitions, np.uint64))
            return mix64(walk_seeds[:, None] + np.arange(count, dtype=np.uint64))

        # A walk takes two steps per symbol on average. Further steps would mostly emit padding.
        num_steps = 2 * length
        return cls(
            random_values(0, num_steps).T | np.uint64(1),
            (random_values(1, key_bits) % num_steps).astype(np.intp),
            random_values(2, key_bits) % 64,
        )

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Pack each walk's sampled bits into an integer LSH key for each row of 64-bit symbols."""
        num_sequences, length = sequences.shape
        num_steps, repetitions = self.moves.shape
        padded = np.full((num_sequences, num_steps), PADDING)
        padded[:, :length] = sequences
        pointers = np.tile(np.arange(num_sequences) * num_steps, (repetitions, 1))
        embedding = np.empty((num_steps, repetitions, num_sequences), np.uint64)
        for symbols, multipliers in zip(embedding, self.moves[:, :, None]):
            padded.take(pointers, out=symbols, mode="clip")
            pointers += (symbols * multipliers).view(np.int64) < 0
        sampled = embedding[self.sampled_steps, np.arange(repetitions)[:, None]]
        bits = sampled >> self.sampled_bits[..., None] & 1
        return (
            (bits << np.arange(bits.shape[1], dtype=np.uint64)[:, None]).sum(axis=1).T
        )


def estimate_repetitions(
    sequences: np.ndarray, max_edits: int, key_bits: int, recall: float, seed: int
) -> int:
    """Estimate the number of walks needed to reach `recall` on sequences with `max_edits` edits.

    The embedding's worst-case bound is far too loose for sizing an index, so recall is measured
    on randomly edited copies, with a margin of two standard errors.
    """
    if not max_edits:
        return 1
    rng = np.random.default_rng(seed)
    length = sequences.shape[1]
    originals = sequences[np.arange(CALIBRATION_TRIALS) % len(sequences)]
    edited = np.array(
        [_apply_random_edits(row, max_edits, rng) for row in originals.tolist()],
        np.uint64,
    )
    allowed_misses = CALIBRATION_TRIALS * (1 - recall)
    allowed_misses = max(allowed_misses - 2 * np.sqrt(allowed_misses * recall), 0)
    for repetitions in range(
        REPETITIONS_PER_BATCH, MAX_REPETITIONS + 1, REPETITIONS_PER_BATCH
    ):
        walks = Walks.draw(
            length,
            key_bits,
            range(repetitions - REPETITIONS_PER_BATCH, repetitions),
            seed,
        )
        original_keys, edited_keys = np.split(
            walks.keys(np.concatenate([originals, edited])), 2
        )
        missed = (original_keys != edited_keys).all(axis=1)
        originals, edited = originals[missed], edited[missed]
        if len(edited) <= allowed_misses:
            return repetitions
    raise ValueError(
        f"a recall of {recall} at {max_edits} edits in {length} words is out of reach"
    )


def _apply_random_edits(
    symbols: list[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly substitute, insert and delete symbols, then pad or truncate to the original length."""
    length = len(symbols)
    new_symbols = rng.integers(1, 1 << 64, 2 * num_edits, np.uint64).tolist()
    positions = np.sort(rng.choice(length, num_edits, replace=False))[::-1]
    for position, edit_type in zip(
        positions.tolist(), rng.integers(3, size=num_edits).tolist()
    ):
        num_removed, num_added = ((1, 1), (0, 1), (1, 0))[edit_type]
        symbols[position : position + num_removed] = [new_symbols.pop()] * num_added
    return (symbols + new_symbols)[:length]
