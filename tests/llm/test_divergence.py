"""Tests for quality rules: exact counts, Jensen-Shannon distances and their guard conditions."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from gaugeflow.llm.divergence import apply_quality_rules, fit_profiles, jensen_shannon
from tests.llm.build import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.llm.plain import repetition_counts


def in_other_language(text: str) -> str:
    return " ".join(
        f"{word}e" if word in COMMON_WORDS else word for word in text.split()
    )


@pytest.fixture(scope="module")
def profiles(spark):
    texts = [generate_text(seed, 300) for seed in range(30)]
    docs_df = documents(spark, [*texts, *map(in_other_language, texts), None, ""])
    return fit_profiles(docs_df.withColumn("lang", when(col("doc_id") < 30, "en")), 15)


def test_jensen_shannon_for_identical_disjoint_and_overlapping_distributions():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [1, 1]]), np.array([1.0, 0.0]))
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_fits_common_word_profile_per_language_including_null(profiles):
    assert [profile.language for profile in profiles] == ["en", "und"]
    assert set(profiles[0].word_shares) == set(COMMON_WORDS)
    assert sum(profiles[0].word_shares.values()) == pytest.approx(0.25, abs=0.03)


def test_counts_match_reference(spark, profiles):
    ngram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        *(ngram, ngram, f"{ngram} x {ngram}", "z " * 8, "z " * 9),
        "same\nsame\n same\n \n \nsame\r\n#*$%&|<>!",
        f"{generate_text(1, 900)}\n" * 400 + generate_text(2, 50),
    ]
    results = collect_sorted_by_id(
        apply_quality_rules(documents(spark, texts), profiles)
    )
    assert [row[1:6] for row in results] == list(map(repetition_counts, texts))
    assert all(row.base_failed and not row.kept for row in results)


def test_distance_filter_rejects_junk_and_matches_prose_to_its_language(
    spark, profiles
):
    text = generate_text(77, 400)
    keywords = [
        word for word in generate_text(78, 900).split() if word not in COMMON_WORDS
    ]
    numbers = map(str, range(400))
    junk = [
        text.upper(),
        text.replace(" ", "$$$ "),
        " ".join(numbers),
        " ".join(keywords),
    ]
    prose = [
        text,
        in_other_language(text),
        *(generate_text(100 + num_words, num_words) for num_words in range(20, 120)),
    ]
    results = collect_sorted_by_id(
        apply_quality_rules(documents(spark, junk + prose), profiles)
    )
    assert not any(row.base_failed for row in results)
    assert [row.kept for row in results] == [False] * len(junk) + [True] * len(prose)
    assert [row.nearest_language for row in results[4:6]] == ["en", "und"]


def test_distance_filter_skips_short_texts(spark, profiles):
    (row,) = apply_quality_rules(
        documents(spark, [" ".join(map(str, range(25)))]), profiles
    ).collect()
    assert row.char_distance > 0.5 and row.kept


def test_only_count_rules_apply_without_profiles(spark):
    docs_df = documents(spark, [(1, generate_text(1, 200).upper())] * 2)
    results = apply_quality_rules(
        docs_df, fit_profiles(documents(spark, [None, ""]))
    ).collect()
    assert [(row.kept, row.char_distance) for row in results] == [(True, None)] * 2
