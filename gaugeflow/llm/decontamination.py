"""Benchmark decontamination: detect exact and fuzzy matches of benchmark items in documents.

Texts are compared word by word, ignoring case and punctuation. For each item length, a sliding
window of that many words is embedded with CGK random walks and looked up in a bit-sampling LSH
index. Every candidate is then verified by exact edit distance, so there are no false positives.
In scripts written without spaces, such as Chinese or Thai, each character counts as a word.

A lossless bigram prefilter skips embedding for most windows: an edit changes at most two bigrams,
so a window that shares too few bigrams with the items of its length cannot match any of them.
"""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from gaugeflow.llm.cgk import PADDING, Walks, estimate_repetitions
from gaugeflow.llm.texts import (
    Words,
    ngram_hashes,
    map_texts,
    concat_ranges,
    translate,
    sanitize_text,
)
from gaugeflow.sources.scratch import materialize

log = logging.getLogger(__name__)

# Extra LSH key bits beyond those needed to distinguish the items of one length.
SPARE_KEY_BITS = 7
EMBEDDING_CELLS = 1 << 21

# The explicit ranges add the kana length and voicing marks, which have no specific Unicode script.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\x{3099}-\x{309C}\x{30FC}\x{FF70}\x{FF9E}\x{FF9F}]"
)
UNSPACED_WEIGHT = 3

UNICODE_PUNCTUATION_PATTERN = (
    r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{30FB}"
    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
ASCII_PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())
TO_SPACES = bytes.maketrans(ASCII_PUNCTUATION, b" " * len(ASCII_PUNCTUATION))


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    A passage leaks an item if their word-level edit distance is at most `edit_percent` of the
    item's length, rounded down. Exact matches are always found; `recall` is the target recall at
    the maximum edit distance. Items shorter than `min_words` must match exactly. Items are
    broadcast in blocks of about `block_bytes`.

    Items with fewer than `min_words` space-separated words and fewer than `min_chars` non-space
    characters are skipped as common phrases, and their count is logged as a warning. Set
    `min_chars` to 0 to disable this. Each character of an unspaced script counts as three.

    Items longer than `max_words` are split evenly into parts within that limit, and are leaked if
    any part matches. A passage that matches the whole item always matches at least one part.
    """

    edit_percent: int = 15
    recall: float = 0.95
    min_words: int = 5
    max_words: int = 100
    block_bytes: int = 4 << 20
    seed: int = 0
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 <= self.edit_percent <= 30 and self.min_words >= 2 and 0 < self.recall < 1
        ):
            raise ValueError(
                "edit_percent must be 0 to 30, min_words 2 or more, recall below 1"
            )
        if self.max_words < 2 * self.min_words:
            raise ValueError("max_words must be at least twice min_words")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` (sorted by item) for each document.

    `benchmark` must have `item_id` and `text` columns. Each leak holds the `item_id` and its
    closest passage: `edits`, `first_word` (zero-based) and `n_words`. Ties go to the earliest, then
    the shortest passage. Texts and items are never truncated. Null and empty texts have no leaks,
    and null items are skipped. Duplicate documents each get a result, benchmark rows are
    deduplicated, and an empty benchmark yields no leaks. No other columns are read.
    """
    leaks_df = _with_leaks(documents, col("doc_id"), benchmark, config)
    return leaks_df.select("doc_id", (size("leaks") > 0).alias("contaminated"), "leaks")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Drop the documents that `find_leaks` flags as contaminated, preserving all columns."""
    leaks_df = _with_leaks(documents, struct("*").alias("row"), benchmark, config)
    return leaks_df.where(size("leaks") == 0).select("row.*")


def _with_leaks(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    """Return `passthrough_col` and a `leaks` column for each document.

    Workers hold one block at a time, regardless of benchmark size. Each block after the first
    needs a separate scan, from which only the matches are materialized and joined back.
    """
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    total_bytes = (
        benchmark.agg(F.sum(octet_length(sanitize_text("text")))).first()[0] or 0
    )
    n_blocks = max(-(-total_bytes // config.block_bytes), 1)

    def detect_leaks(block_id: int) -> Column:
        in_block = pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        return _detect_item_leaks(items.where(in_block), config).alias("leaks")

    if n_blocks == 1:
        return documents.select(passthrough_col, detect_leaks(0)).withColumn(
            "leaks", sort_array("leaks")
        )
    join_key = struct("doc_id", sha2(sanitize_text("text"), 256).alias("digest")).alias(
        "key"
    )
    match_dfs = [
        materialize(
            documents.select(join_key, detect_leaks(block_id))
            .where(size("leaks") > 0)
            .distinct()
        )
        for block_id in range(1, n_blocks)
    ]
    by_document = reduce(lambda acc, df: acc.union(df), match_dfs).groupBy("key")
    extra_leaks_df = materialize(
        by_document.agg(flatten(collect_list("leaks")).alias("further"))
    )
    return (
        documents.select(passthrough_col, join_key, detect_leaks(0))
        .join(extra_leaks_df, "key", "left")
        .withColumn("leaks", sort_array(concat("leaks", coalesce("further", array()))))
        .drop("key", "further")
    )


def _detect_item_leaks(items: DataFrame, config: LeakSearchConfig) -> Column:
    block = items.toArrow().sort_by("text")
    item_ids = block["item_id"]
    groups = _group_items(block["text"].combine_chunks(), config)
    build_searcher = partial(_LeakSearcher, item_ids, groups, config.seed)
    return map_texts(
        "text", build_searcher, from_arrow_type(_leak_list_type(item_ids.type))
    )


def find_closest_passage(item: list[int], text: list[int]) -> tuple[int, int, int]:
    """Return (edits, start, length) of the best match, preferring the earliest, then shortest."""
    edits, end = _find_best_match_end(item, text, anywhere=True)
    _, length = _find_best_match_end(
        item[::-1], text[:end][: -len(item) - edits - 1 : -1], anywhere=False
    )
    return edits, end - length, length


def _find_best_match_end(
    item: list[int], text: list[int], anywhere: bool
) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match of `item` in `text`.

    The match must start at offset 0 unless `anywhere` is set. Uses Myers' bit-parallel algorithm:
    bit `i` of `v_pos` or `v_neg` marks a vertical delta of +1 or -1 at row `i` of the current
    column of the edit distance matrix.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(item):
        symbol_masks[symbol] |= 1 << position
    row_mask = (1 << len(item)) - 1
    last_row = len(item) - 1
    v_pos, v_neg, distance = row_mask, 0, len(item)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = ((match_mask & v_pos) + v_pos ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | row_mask & ~(diag_zero | v_pos)
        h_neg = diag_zero & v_pos
        distance += (h_pos >> last_row & 1) - (h_neg >> last_row & 1)
        h_pos = h_pos << 1 | (not anywhere)
        h_neg = h_neg << 1
        v_pos = row_mask & (h_neg | ~(diag_zero | h_pos))
        v_neg = row_mask & diag_zero & h_pos
        if distance < best[0]:
            best = (distance, end)
    return best


def _leak_list_type(id_type: pa.DataType) -> pa.DataType:
    passage_fields = {
        "edits": pa.int32(),
        "first_word": pa.int64(),
        "n_words": pa.int32(),
    }
    return pa.list_(pa.struct({"item_id": id_type, **passage_fields}))


def _normalize_texts(texts: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(texts)
    return translate(
        pc.replace_substring_regex(lowered, UNICODE_PUNCTUATION_PATTERN, " "), TO_SPACES
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.split(
        pc.replace_substring_regex(
            _normalize_texts(texts), UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
    )


def _is_common_phrase(texts: pa.Array, config: LeakSearchConfig) -> np.ndarray:
    """Return a mask of the non-empty items that are below both `min_words` and `min_chars`."""
    normalized = _normalize_texts(texts)
    n_words = Words.split(normalized).counts
    n_chars, n_unspaced = (
        pc.count_substring_regex(normalized, pattern).to_numpy()
        for pattern in (r"\S", UNSPACED_SCRIPT_PATTERN)
    )
    n_chars = n_chars + (UNSPACED_WEIGHT - 1) * n_unspaced
    return (n_words > 0) & (n_words < config.min_words) & (n_chars < config.min_chars)


@dataclass(frozen=True)
class _ItemGroup:
    """Items or item parts of equal length, with block row indices, word hashes and LSH settings."""

    rows: np.ndarray
    items: np.ndarray
    edits: int
    key_bits: int
    repetitions: int


def _group_items(texts: pa.Array, config: LeakSearchConfig) -> list[_ItemGroup]:
    words, groups = _split_words(texts), []
    word_hashes, (text_indices, starts, lengths) = words.hashes(), _split_into_parts(
        words, config.max_words
    )
    is_common = _is_common_phrase(texts, config)
    if is_common.any():
        log.warning(
            "%d of %d benchmark items are too short to be sought",
            is_common.sum(),
            len(texts),
        )
    is_searchable = ~is_common[text_indices]
    for length in np.unique(lengths[is_searchable]).tolist():
        in_group = is_searchable & (lengths == length)
        parts = (
            text_indices[in_group].astype(np.uint64),
            word_hashes[starts[in_group, None] + np.arange(length)],
        )
        unique_parts = np.unique(np.column_stack(parts), axis=0)
        rows = unique_parts[:, 0].astype(np.intp)
        items = unique_parts[:, 1:]
        max_edits = (
            length * config.edit_percent // 100 if length >= config.min_words else 0
        )
        # Exact matching needs only one walk, and all bits agree, so a wide key costs no recall.
        key_bits = len(rows).bit_length() + SPARE_KEY_BITS if max_edits else 48
        repetitions = estimate_repetitions(
            items, max_edits, key_bits, config.recall, config.seed
        )
        groups.append(_ItemGroup(rows, items, max_edits, key_bits, repetitions))
    return groups


def _split_into_parts(
    words: Words, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts evenly into the fewest parts; return each part's text index, start and length."""
    n_parts = -(-words.counts // max_words)
    text_indices = np.arange(len(n_parts)).repeat(n_parts)
    part_indices = concat_ranges(np.zeros_like(n_parts), n_parts)
    starts, ends = (
        words.counts[text_indices] * (part_indices + n) // n_parts[text_indices]
        for n in (0, 1)
    )
    return text_indices, words.offsets[text_indices] + starts, ends - starts


class _LshIndex:
    """LSH tables for one item group, stored as a single sorted array with a key range per walk."""

    def __init__(self, group: _ItemGroup, seed: int):
        self.group = group
        self.length = group.items.shape[1]
        bigrams = ngram_hashes(group.items.T, 2)
        # A doubled-word bigram matches throughout a run of that word, so use it only if needed.
        is_informative = group.items.T[:-1] != group.items.T[1:]
        if is_informative.sum(axis=0).min() <= 2 * group.edits:
            is_informative[:] = True
        self.pairs = bigrams[is_informative]
        self.needed = is_informative.sum(axis=0).min() - 2 * group.edits
        self._walks = Walks.draw(
            self.length, group.key_bits, range(group.repetitions), seed
        )
        self._at_once = max(EMBEDDING_CELLS // self._walks.moves.size, 1)
        batch_starts = range(0, len(group.items), self._at_once)
        keys = np.concatenate(
            [self._keys(group.items[i : i + self._at_once]) for i in batch_starts]
        )
        order = np.argsort(keys)
        self._sorted_keys = keys[order]
        self._items = (order // group.repetitions).astype(np.int32)

    def collisions(
        self, word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator:
        """Yield (window, item) indices that collide in any walk. Windows are padded from `ends`."""
        for offset in range(0, len(starts), self._at_once):
            positions = starts[offset : offset + self._at_once, None] + np.arange(
                self.length
            )
            in_bounds = positions < ends[offset : offset + self._at_once, None]
            keys = self._keys(
                np.where(in_bounds, word_hashes.take(positions, mode="clip"), PADDING)
            )
            bucket_starts = np.searchsorted(self._sorted_keys, keys)
            counts = np.searchsorted(self._sorted_keys, keys, "right") - bucket_starts
            windows = (
                offset + np.arange(len(keys)).repeat(counts) // self.group.repetitions
            )
            yield from set(
                zip(
                    windows.tolist(),
                    self._items[concat_ranges(bucket_starts, counts)].tolist(),
                )
            )

    def _keys(self, sequences: np.ndarray) -> np.ndarray:
        walk_prefixes = (
            np.arange(self.group.repetitions, dtype=np.uint64) << self.group.key_bits
        )
        return (self._walks.keys(sequences) | walk_prefixes).ravel()


class _LeakSearcher:
    def __init__(self, item_ids: pa.ChunkedArray, groups: list[_ItemGroup], seed: int):
        self._item_ids = item_ids.to_pylist()
        self._result_type = _leak_list_type(item_ids.type)
        self._tables = [_LshIndex(group, seed) for group in groups]
        # Map each bigram to a bitmask of the groups that contain it. Groups may share a bit.
        group_masks = defaultdict(int)
        for group_idx, lsh_index in enumerate(self._tables):
            for bigram in lsh_index.pairs.tolist():
                group_masks[bigram] |= 1 << group_idx % 64
        self._pairs = pa.array(group_masks.keys(), pa.uint64())
        self._users = np.array([*group_masks.values(), 0], np.uint64)

    def __call__(self, texts: pa.Array) -> pa.Array:
        best_matches = [{} for _ in range(len(texts))]
        for text_idx, row, passage in self._passages(_split_words(texts)):
            best_matches[text_idx][row] = min(
                best_matches[text_idx].get(row, passage), passage
            )
        leaks = [
            [(self._item_ids[row], *best) for row, best in matches.items()]
            for matches in best_matches
        ]
        return pa.array(leaks, self._result_type)

    def _passages(
        self, words: Words
    ) -> Iterator[tuple[int, int, tuple[int, int, int]]]:
        word_hashes = words.hashes()
        bigram_ids = pc.index_in(ngram_hashes(word_hashes, 2), self._pairs).fill_null(
            len(self._pairs)
        )
        group_masks = self._users[bigram_ids.to_numpy()]
        hit_positions = np.flatnonzero(group_masks)
        group_masks = group_masks[hit_positions]
        for group_idx, lsh_index in enumerate(self._tables):
            group = lsh_index.group
            hits = hit_positions[group_masks & np.uint64(1 << group_idx % 64) != 0]
            if lsh_index.length == 1:
                starts = np.flatnonzero(np.isin(word_hashes, group.items))
            else:
                starts = _find_dense_window_starts(
                    hits, lsh_index.needed, lsh_index.length - 1
                )
            text_indices = words.owners[starts]
            candidates = defaultdict(list)
            for window_idx, item_idx in lsh_index.collisions(
                word_hashes, starts, words.offsets[text_indices + 1]
            ):
                candidates[int(text_indices[window_idx]), item_idx].append(
                    starts[window_idx]
                )
            for (text_idx, item_idx), positions in candidates.items():
                text_words = word_hashes[
                    words.offsets[text_idx] : words.offsets[text_idx + 1]
                ]
                range_starts = (
                    np.sort(positions) - words.offsets[text_idx] - group.edits
                )
                for start, end in _merge_ranges(
                    range_starts.clip(0), lsh_index.length + 2 * group.edits
                ):
                    match = find_closest_passage(
                        group.items[item_idx].tolist(), text_words[start:end].tolist()
                    )
                    if match[0] <= group.edits:
                        yield text_idx, group.rows[item_idx], (
                            match[0],
                            start + match[1],
                            match[2],
                        )


def _merge_ranges(starts: np.ndarray, length: int) -> Iterator[tuple[int, int]]:
    """Merge overlapping or adjacent ranges of equal `length`. `starts` must be sorted."""
    gaps = np.diff(starts) > length
    ends = starts[np.append(gaps, True)] + length
    return zip(starts[np.append(True, gaps)].tolist(), ends.tolist())


def _find_dense_window_starts(
    hits: np.ndarray, min_hits: int, window_size: int
) -> np.ndarray:
    """Return the start of every window containing at least `min_hits` of the sorted `hits`."""
    latest = hits[: max(len(hits) - min_hits + 1, 0)]
    earliest = np.maximum(hits[min_hits - 1 :] - window_size + 1, 0)
    earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
    earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
    return concat_ranges(earliest, latest - earliest + 1)
