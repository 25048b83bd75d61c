"""Tests for license notice detection, checked against a brute-force search of word n-grams."""

import random
import re

import pytest

from gaugeflow.llm.licenses import NOTICES, LicenseNotice, scan_licenses
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.llm.plain import edit_distance


def add_typos(phrase: str, num_edits: int, rng: random.Random) -> str:
    chars = list(phrase)
    for position in sorted(rng.sample(range(len(chars)), num_edits), reverse=True):
        chars[position : position + 1] = rng.choice(["q", f"q{chars[position]}", ""])
    return "".join(chars)


def min_edit_distance(text: str, phrase: str) -> int:
    words = re.findall("[a-z0-9]+", text.lower())
    ngrams = (" ".join(words[i:j]) for j in range(len(words) + 1) for i in range(j))
    return min(
        edit_distance(ngram, phrase)
        for ngram in ngrams
        if abs(len(ngram) - len(phrase)) < 9
    )


def test_seed_filter_finds_all_notices_within_max_edits(spark):
    rng = random.Random(3)
    cases = [
        (notice, f"so it {add_typos(notice.phrase, edits, rng)} is so")
        for notice in NOTICES
        for edits in range(notice.max_edits + 2)
        for _ in range(2)
    ]
    results = collect_sorted_by_id(
        scan_licenses(documents(spark, [text for _, text in cases]))
    )
    for (notice, text), row in zip(cases, results):
        min_edits = min_edit_distance(text, notice.phrase)
        edits = [match.edits for match in row.matches if match.notice == notice.phrase]
        assert edits == [min_edits] * (min_edits <= notice.max_edits), text


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 é\n * Under the GNU General\n * Public Licence; CC-BY, cc by.\nPermit license."
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [
        (m.label, m.edits, m.first_word, text[m.start : m.end]) for m in row.matches
    ] == [
        ("gpl", 1, 4, "GNU General\n * Public Licence"),
        ("cc-by", 0, 8, "CC-BY"),
        ("cc-by", 0, 10, "cc by"),
    ]
    assert (row.n_words, row.labels, row.score) == (14, ["cc-by", "gpl"], 1.0)


def test_edge_cases_have_no_matches_and_long_texts_are_fully_scanned(spark):
    long_text = f"{generate_text(2, 1000)} " * 400 + "Mozila Public License"
    rows = [
        *EDGE_CASE_TEXTS,
        (98, long_text),
        (99, "MIT license " * 3000),
        (99, "MIT license " * 3000),
    ]
    *edge_case_rows, long_row, first_copy, second_copy = collect_sorted_by_id(
        scan_licenses(documents(spark, rows))
    )
    assert {
        (row.score, len(row.matches), len(row.labels)) for row in edge_case_rows
    } == {(0, 0, 0)}
    assert (long_row.matches[0].first_word, long_row.score) == (
        400_000,
        pytest.approx(21 / 22),
    )
    assert first_copy == second_copy
    assert sum(match.notice == "mit license" for match in first_copy.matches) == 3000


def test_rejects_notice_too_short_for_max_edits(spark):
    with pytest.raises(ValueError, match="more characters than edits"):
        scan_licenses(documents(spark, []), [LicenseNotice("cc", "cc", max_edits=2)])
