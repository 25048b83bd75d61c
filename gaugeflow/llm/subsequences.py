"""Gap-weighted subsequence kernel for word similarity.

Two words are similar if they share characters in the same order, contiguous or not. Each
three-character subsequence has a weight that decays with the number of characters skipped, so
`stu-upid` and `stxupid` stay close to `stupid`. Word boundaries count as characters, and
non-alphanumeric characters are ignored.
"""

import re
from dataclasses import dataclass

import numpy as np

from gaugeflow.llm.texts import slice_by_offsets, lengths_to_offsets, concat_ranges

DECAY = 0.7
MAX_SKIPPED = 3
SLICE_CHARACTERS = 1 << 14

# Code points are mapped to bytes modulo a prime, which avoids collisions within a single script.
FOLD_MODULUS = 251
WORD_END = 255
NOT_ALPHANUMERIC = re.compile(r"[^\w ]|_")


@dataclass(frozen=True)
class _SparseFeatures:
    """L2-normalised sparse vectors in COO format: word index, subsequence and weight per entry."""

    words: np.ndarray
    subsequences: np.ndarray
    weights: np.ndarray


class SubsequenceKernel:
    """Computes cosine similarity to a fixed list of landmarks. Words must not contain spaces."""

    def __init__(self, landmarks: list[str]):
        features = _extract_features(landmarks)
        order = np.argsort(features.subsequences, kind="stable")
        subsequences, counts = np.unique(features.subsequences, return_counts=True)
        self._width = len(landmarks)
        self._landmarks = features.words[order]
        self._weights = features.weights[order]
        self._starts = np.append(0, lengths_to_offsets(counts)[:-1])
        self._counts = np.append(0, counts)
        self._entry_of = np.zeros(1 << 24, np.min_scalar_type(len(subsequences)))
        self._entry_of[subsequences] = np.arange(1, len(subsequences) + 1)

    def blocks(self, words: list[str]):
        """Yield the similarity matrix in row blocks of bounded size."""
        for rows in slice_by_offsets(
            lengths_to_offsets([len(word) + 2 for word in words]), SLICE_CHARACTERS
        ):
            yield self._block(words[rows])

    def __call__(self, words: list[str]) -> np.ndarray:
        return np.concatenate([np.zeros((0, self._width)), *self.blocks(words)])

    def _block(self, words: list[str]) -> np.ndarray:
        features = _extract_features(words)
        entries = self._entry_of[features.subsequences]
        matched = np.flatnonzero(entries)
        counts = self._counts[entries[matched]]
        postings = concat_ranges(self._starts[entries[matched]], counts)
        flat_indices = (features.words[matched] * self._width).repeat(
            counts
        ) + self._landmarks[postings]
        products = features.weights[matched].repeat(counts) * self._weights[postings]
        similarities = np.bincount(flat_indices, products, len(words) * self._width)
        return similarities.reshape(len(words), self._width)


def encode_characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return byte codes for all characters and word boundaries, and the word index of each."""
    cleaned = NOT_ALPHANUMERIC.sub("", f" {'  '.join(words)} " if words else "")
    code_points = np.frombuffer(cleaned.encode("utf-32-le"), "<u4")
    is_boundary = code_points == ord(" ")
    symbols = np.where(is_boundary, WORD_END, code_points % FOLD_MODULUS).astype(
        np.int64
    )
    return symbols, (np.cumsum(is_boundary) - 1) // 2


def _extract_features(words: list[str]) -> _SparseFeatures:
    symbols, word_indices = encode_characters(words)
    prefixes = word_indices << 26 | symbols << 18
    occurrences = []
    # Bit-pack each occurrence as (word index, three characters, skip count) so one sort groups them.
    for skipped in range(MAX_SKIPPED + 1):
        span = skipped + 2
        starts = np.flatnonzero(word_indices[:-span] == word_indices[span:])
        partial_keys = prefixes[starts] | symbols[starts + span] << 2 | skipped
        occurrences += [
            partial_keys | symbols[starts + middle] << 10 for middle in range(1, span)
        ]
    packed = np.sort(np.concatenate(occurrences))
    keys = packed >> 2
    is_new_key = np.diff(keys, prepend=-1) != 0
    weights = np.bincount(
        np.cumsum(is_new_key) - 1, (DECAY ** np.arange(4))[packed & 3]
    )
    keys = keys[is_new_key]
    word_indices = keys >> 24
    norms = np.sqrt(np.bincount(word_indices, weights**2))
    return _SparseFeatures(word_indices, keys & 0xFFFFFF, weights / norms[word_indices])
