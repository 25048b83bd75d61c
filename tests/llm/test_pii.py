"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest

from gaugeflow.llm import pii
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.llm.plain import certain_spans

TEXT_FRAGMENTS = [
    *"@.-+ (_)é😀\n",
    *("a", "x.y", "0", "1", "25", "255", "256", "007", "1.2.3", "+1 555", "@b.c"),
    *("4111111111111111", "4111 1111 1111 1111", "+44 20 7946 0958"),
]

PII_EXAMPLES = {
    "Please call (212) 555-0143 today.": ("local_phone", "(212) 555-0143"),
    "Her SSN is 219-09-9999.": ("ssn", "219-09-9999"),
    "Pay to DE89 3704 0044 0532 0130 00 soon.": ("iban", "DE89 3704 0044 0532 0130 00"),
    "Use password=tr0ub4dor now.": ("secret", "tr0ub4dor"),
    f'Set token = "{"9f2c4e1a" * 4}".': ("secret", "9f2c4e1a" * 4),
    "Dear Jane Smith, welcome.": ("name", "Jane Smith"),
}

NON_PII_EXAMPLES = [
    "See the General Public License on Baker Street.",
    "Order 4111111111111112 has shipped.",
    "Run version 1.2.3.400 with password=changeme.",
    "Of Of Of Anna Anna Anna",
    generate_text(1, 300),
]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(
        documents(spark, [*PII_EXAMPLES, *NON_PII_EXAMPLES, *EDGE_CASE_TEXTS] * 5)
    )


def spans_of(spark, model, texts):
    spans_df = documents(spark, texts).select(
        "doc_id", pii.detect_pii_spans("text", model)
    )
    return [row[1] for row in collect_sorted_by_id(spans_df)]


def test_strict_pattern_spans_match_reference(spark, model):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    for text, spans in zip(texts, spans_of(spark, model, texts), strict=True):
        assert [span[:3] for span in spans if span.certain] == certain_spans(text), text


def test_classifier_detects_additional_pii_types_without_false_positives(spark, model):
    texts = [*PII_EXAMPLES, *NON_PII_EXAMPLES]
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, spans_of(spark, model, texts))
    ]
    assert actual == [[span] for span in PII_EXAMPLES.values()] + [[]] * len(
        NON_PII_EXAMPLES
    )


def test_handles_very_long_tokens_and_many_spans(spark, model):
    long_prefix = " ".join(fragment * 200_000 for fragment in ("a", "7", "1-", "b."))
    texts = [f"{long_prefix} me@a{'.b' * 100_000}", "8.8.8.8, " * 5000]
    email_spans, ip_spans = spans_of(spark, model, texts)
    assert [span[:3] for span in email_spans] == [
        ("email", len(long_prefix) + 1, len(texts[0]))
    ]
    assert [span.start for span in ip_spans] == list(range(0, 45_000, 9))


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = ["😀 a@b.example,8.8.8.8.", "+1 5555555555@b.example end", *EDGE_CASE_TEXTS]
    redacted = collect_sorted_by_id(
        documents(spark, texts).select("doc_id", pii.redact("text", model))
    )
    assert [row[1] for row in redacted] == [
        "😀 [EMAIL],[IP].",
        "[PHONE] end",
        *EDGE_CASE_TEXTS,
    ]


def test_estimates_labeling_function_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.75, 0.65, 0.9])
    labels = np.where(rng.random(40_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((40_000, 5)) < true_reliabilities, labels, -labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    patterns, counts = np.unique(votes, return_counts=True, axis=0)
    reliabilities, _ = pii.estimate_reliabilities(patterns, counts)
    assert reliabilities == pytest.approx(true_reliabilities, abs=0.02)


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, feed_folder, model, capsys):
    docs_df = spark.read.parquet(f"{feed_folder}/documents.parquet")
    docs_df.select(pii.redact("text", model)).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
