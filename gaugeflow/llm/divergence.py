"""Quality rules based on a document's divergence from a language profile.

Each text is summarized by two histograms: one over character classes, and one over a language's
most common words, with an extra bin for consecutive repeated words and another for all other words.
Each is compared with the profile by Jensen-Shannon distance, which is 0 for identical histograms
and 1 for disjoint ones. This catches all-caps text, symbol noise, keyword lists and keyword
stuffing without a separate rule for each. Simple repetition counts are also reported.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    median,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from gaugeflow.llm.texts import Words, map_texts, to_bytes, to_strings

CHAR_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol", "other")
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 8

METRICS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "word_chars": pa.int64(),
        "n_symbols": pa.int64(),
        "n_dup_lines": pa.int64(),
        "n_repeat_words": pa.int64(),
        "nearest_language": pa.string(),
        "char_distance": pa.float64(),
        "word_distance": pa.float64(),
        "echo_distance": pa.float64(),
    }
)


@dataclass(frozen=True)
class LanguageProfile:
    """Expected relative frequencies of a language's character classes and common words."""

    language: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]


@dataclass(frozen=True)
class QualityThresholds:
    """Quality filter thresholds. Each distance applies only to texts meeting its minimum length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.2
    min_chars_for_distance: int = 100
    max_word_distance: float = 0.25
    min_words_for_distance: int = 50


def fit_profiles(
    documents: DataFrame, n_top_words: int = 20, max_languages: int = 1000
) -> list[LanguageProfile]:
    """Fit one profile per `lang` value using all documents, treating null as `und`.

    Languages with no words are omitted, and an empty table yields no profiles.

    Character class frequencies are medians across documents, so they are robust to outliers.
    Common words are ranked by frequency, with ties broken lexicographically. Both are partially
    aggregated before the shuffle. Raises ValueError if there are more than `max_languages`
    languages, which suggests bad input.
    """
    language = coalesce(col("lang").cast("string"), lit("und")).alias("language")
    class_counts_df = documents.select(
        language, map_texts("text", _build_class_counter, "array<long>").alias("counts")
    ).select("*", aggregate("counts", lit(0.0), lambda acc, n: acc + n).alias("total"))
    # Rounding limits the number of distinct values the exact median holds in memory.
    class_freqs = (
        F.round(col("counts")[i] / col("total"), 3) for i in range(len(CHAR_CLASSES))
    )
    class_freqs_df = (
        class_counts_df.where("total > 0")
        .groupBy("language")
        .agg(array(*map(median, class_freqs)).alias("class_shares"))
    )
    word_counts_df = (
        documents.select(language, explode(split("text", r"\s+")).alias("word"))
        .where("word != ''")
        .groupBy("language", "word")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("language").orderBy(desc("count"), "word")
    )
    top_words_df = (
        word_counts_df.withColumn("rank", rank)
        .where(col("rank") <= n_top_words)
        .groupBy("language")
        .agg(sort_array(collect_list(struct("word", "count"))).alias("common"))
    )
    totals_df = word_counts_df.groupBy("language").agg(F.sum("count").alias("total"))
    rows = (
        class_freqs_df.join(top_words_df, "language")
        .join(totals_df, "language")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return [
        LanguageProfile(
            row.language,
            tuple(row.class_shares),
            {word: count / row.total for word, count in row.common},
        )
        for row in sorted(rows)
    ]


def apply_quality_rules(
    documents: DataFrame,
    profiles: list[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics and flags against each document's nearest profile, without a shuffle.

    Returns one row per input row, including duplicates and texts of any length. Only `doc_id` and
    `text` are read. Words are split on ASCII whitespace. Besides `doc_id` and `n_words`, the output
    columns are:

    - `word_chars` and `n_symbols`: counts of code points in words and of those in `SYMBOLS`;
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: the number of words covered by an 8-gram that is repeated in the text;
    - `base_failed`: too few words (including null and empty texts) or too many repeated words;
    - `kept`: not `base_failed`, and the squared distances, each divided by its squared threshold,
      sum to at most 1. Short texts vary more by chance, so sampling noise is subtracted first;
    - `nearest_language` (ties go to the first profile), `char_distance`, `word_distance`, and
      `echo_distance`, which measures consecutive repeated words with just two bins and so needs no
      separate minimum length. These are null if the text has no words or there are no profiles,
      and null values never fail a document.
    """
    metrics = map_texts(
        "text", lambda: _MetricsCalculator(profiles), from_arrow_type(METRICS_TYPE)
    )
    n_words = col("n_words")
    word_chars = col("word_chars")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )

    def score_distance(
        col_name: str, threshold: float, n_bins: int, length: Column, min_length: int
    ) -> Column:
        # Twice the expected divergence, in bits, between a sample of this length and its source.
        noise = try_divide(lit(n_bins / (4 * np.log(2))), length)
        score = when(length >= min_length, (F.pow(col_name, 2) - noise) / threshold**2)
        return greatest(score, lit(0.0))

    n_word_bins = max((len(profile.word_shares) for profile in profiles), default=0)
    char_threshold = thresholds.max_char_distance
    word_threshold = thresholds.max_word_distance
    anomaly_score = (
        score_distance(
            "char_distance",
            char_threshold,
            len(CHAR_CLASSES),
            word_chars,
            thresholds.min_chars_for_distance,
        )
        + score_distance(
            "word_distance",
            word_threshold,
            n_word_bins,
            n_words,
            thresholds.min_words_for_distance,
        )
        + score_distance(
            "echo_distance", word_threshold, 2, n_words, thresholds.min_words
        )
    )
    return (
        documents.select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
        .select(
            "doc_id",
            *METRICS_TYPE.names[:5],
            base_failed.alias("base_failed"),
            (~base_failed & (anomaly_score <= 1)).alias("kept"),
            *METRICS_TYPE.names[5:],
        )
    )


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of `counts` and `reference`."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-12)
    expected = reference / max(reference.sum(), 1e-12)
    divergence = (
        _entropy((observed + expected) / 2)
        - (_entropy(observed) + _entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.maximum(probs, 1e-300))).sum(axis=-1)


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if character in WHITE_SPACE:
        return "space"
    if character in SYMBOLS:
        return "symbol"
    if category == "Lu":
        return "capital"
    class_by_category = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
    return class_by_category.get(category[0], "other")


def _build_class_table() -> np.ndarray:
    """Build a class lookup table for BMP code points. Higher code points use the last entry."""
    return np.array(
        [
            CHAR_CLASSES.index(_classify_char(chr(code_point)))
            for code_point in range(1 << 16)
        ],
        np.uint8,
    )


def _class_counts(texts: pa.Array, class_table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        to_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    text_indices = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy())
    return _histograms(
        text_indices,
        class_table.take(code_points, mode="clip"),
        len(texts),
        len(CHAR_CLASSES),
    )


def _build_class_counter():
    class_table = _build_class_table()
    return lambda texts: pa.array(
        _class_counts(texts, class_table).tolist(), pa.list_(pa.int64())
    )


def _histograms(
    text_indices: np.ndarray, bins: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        text_indices * n_bins + bins, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


class _MetricsCalculator:
    def __init__(self, profiles: list[LanguageProfile]):
        self._profiles = profiles
        self._table = _build_class_table()
        common_words = sorted(
            {word for profile in profiles for word in profile.word_shares}
        )
        self._common = pa.array(common_words, pa.string())
        word_to_idx = {word: i for i, word in enumerate(common_words)}
        self._columns = [
            [word_to_idx[word] for word in profile.word_shares] for profile in profiles
        ]

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        class_counts = _class_counts(texts, self._table)
        columns = [
            words.counts,
            class_counts.sum(axis=1) - class_counts[:, CHAR_CLASSES.index("space")],
            class_counts[:, CHAR_CLASSES.index("symbol")],
            [_count_duplicate_lines(text) for text in to_strings(texts)],
            _count_repeated_words(words),
            *self._nearest(words, class_counts),
        ]
        arrays = [
            pa.array(values, field.type) for values, field in zip(columns, METRICS_TYPE)
        ]
        return pa.StructArray.from_arrays(arrays, fields=list(METRICS_TYPE))

    def _nearest(self, words: Words, class_counts: np.ndarray) -> list:
        """Return each text's nearest language and its character, word and repeat distances."""
        if not self._profiles:
            return [[None] * len(class_counts)] * 4
        bins = (
            pc.index_in(words.vocabulary, self._common)
            .fill_null(len(self._common))
            .to_numpy()
        )
        bins = bins[words.ids]
        n_bins = len(self._common) + 2
        bins[1:][(np.diff(words.ids) == 0) & (np.diff(words.owners) == 0)] = n_bins - 1
        counts = _histograms(words.owners, bins, len(class_counts), n_bins)
        char_dist, word_dist, repeat_dist = np.zeros(
            (3, len(self._profiles), len(class_counts))
        )
        for i, (profile, columns) in enumerate(zip(self._profiles, self._columns)):
            observed = counts[:, [*columns, -1]]
            expected = np.array([*profile.word_shares.values()])
            # The expected rate of consecutive repeats is the probability that two draws are equal.
            expected = np.append(
                expected - expected**2, [np.sum(expected**2), 1 - expected.sum()]
            )
            observed = np.column_stack([observed, words.counts - observed.sum(axis=1)])
            word_dist[i] = jensen_shannon(observed, expected)
            repeat_counts = np.column_stack(
                [counts[:, -1], words.counts - counts[:, -1]]
            )
            repeat_dist[i] = jensen_shannon(
                repeat_counts, np.array([expected[-2], 1 - expected[-2]])
            )
            char_dist[i] = jensen_shannon(class_counts, np.array(profile.class_shares))
        best = (char_dist + word_dist).argmin(axis=0)
        rows = np.arange(len(class_counts))
        languages = np.array([profile.language for profile in self._profiles], object)
        results = (
            languages[best],
            char_dist[best, rows],
            word_dist[best, rows],
            repeat_dist[best, rows],
        )
        return [np.where(words.counts > 0, values, None) for values in results]


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    if len(words.ids) < REPEAT_WINDOW:
        return np.zeros_like(words.counts)
    ngrams = sliding_window_view(words.ids, REPEAT_WINDOW)
    text_indices = words.owners[: len(ngrams)]
    # Key each n-gram by text and word ids. N-grams that cross a text boundary get a unique key.
    text_keys = np.where(
        text_indices == words.owners[REPEAT_WINDOW - 1 :],
        text_indices,
        ~np.arange(len(ngrams)),
    )
    keys = np.empty((len(ngrams), REPEAT_WINDOW + 1), np.int32)
    keys[:, 0], keys[:, 1:] = text_keys, ngrams
    packed = pa.Array.from_buffers(
        pa.binary(keys[0].nbytes), len(keys), [None, pa.py_buffer(keys)]
    )
    ngram_ids = packed.dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
    is_covered = np.zeros(len(words.ids), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shift : shift + len(ngrams)] |= is_repeated
    return np.bincount(words.owners[is_covered], minlength=len(words.counts))
