"""Tests for training data sampling, the byte CNN and the toxicity SVM. All insults are synthetic."""

import random
import zlib
from collections import Counter
from dataclasses import astuple
from itertools import combinations, cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from gaugeflow.llm import byte_cnn, subsequences, toxicity
from gaugeflow.llm.corpus import Corpus
from gaugeflow.llm.examples import Examples, is_held_out, sample_training_examples
from tests.build import make_df
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

INSULTS = ("blockhead", "nitwit", "wretched")


def insert_insult(text: str, insult: str, seed: int) -> str:
    words = text.split()
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def network():
    good = [generate_text(seed, 100) for seed in range(40)]
    bad = [
        text.upper() if n % 2 else text.replace(" ", "### ")
        for n, text in enumerate(good)
    ]
    return byte_cnn.train_network(
        Examples.of(good + bad, [1] * 40 + [0] * 40), steps=60
    )


@pytest.fixture(scope="module")
def machine():
    clean = [generate_text(seed, 80) for seed in range(200)] + [
        "A block of wood, a head of wit."
    ]
    toxic = [
        insert_insult(generate_text(-seed, 80), INSULTS[seed % 3], seed)
        for seed in range(300, 360)
    ]
    return toxicity.train_toxicity(
        Examples.of(clean + toxic, [0] * len(clean) + [1] * len(toxic))
    )


@pytest.fixture(scope="module")
def recorded(spark, feed_folder):
    """Return a scorer trained on the recorded corpus and 300,000 words of held-out clean text.

    In this corpus, insult words also occur in non-toxic contexts.
    """
    corpus = Corpus(spark, Path(feed_folder).with_name("sf0.1"))
    labels_df = corpus.read("labels").filter("toxic = 0").filter(is_held_out())
    rows = collect_sorted_by_id(
        corpus.read("documents").join(labels_df, "doc_id").select("doc_id", "text")
    )
    words = (word for row in rows for word in (row.text or "").split())
    return toxicity.ToxicityScorer(corpus.toxicity_model()), list(
        islice(cycle(words), 300_000)
    )


def test_training_sample_respects_limits_and_excludes_held_out_rows(spark):
    doc_rows = [(n, f"{n:010}") for n in range(300)] * 2 + [
        (300, None),
        (None, "no id"),
        (303, "x"),
    ]
    label_rows = [(n, n % 2) for n in range(301)] * 2 + [(None, 1), (303, None)]
    docs_df = documents(spark, doc_rows)
    labels_df = make_df(spark, "doc_id long, good int", label_rows)
    full_sample = sample_training_examples(docs_df, labels_df, "good")
    doc_ids = [int(text) for text in full_sample.texts.to_pylist()]
    assert sorted(doc_ids) == [n for n in range(300) if zlib.crc32(b"%d" % n) % 3 != 1]
    assert full_sample.labels.tolist() == [n % 2 == 1 for n in doc_ids]
    assert (
        len(sample_training_examples(docs_df, labels_df, "good", max_rows=50).texts)
        == 50
    )
    assert (
        len(sample_training_examples(docs_df, labels_df, "good", max_bytes=205).texts)
        == 20
    )


def test_gradient_matches_finite_differences(network):
    weights = [weight.astype(float) for weight in astuple(network)]
    rng = np.random.default_rng(1)
    chunks = rng.integers(256, size=(4, 2, 40), dtype=np.uint8)
    labels = np.array([0, 1, 1, 0])

    def compute_loss(params) -> float:
        model = byte_cnn.ByteNetwork(*params)
        features = model.describe(model.responses(chunks.reshape(8, 40)).max(axis=0))
        logits = (features @ model.output).reshape(4, 2).mean(
            axis=1
        ) + model.output_bias
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = astuple(
        byte_cnn.compute_gradient(byte_cnn.ByteNetwork(*weights), chunks, labels)
    )
    for layer, gradient in enumerate(gradients):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = [
            weight + step if n == layer else weight for n, weight in enumerate(weights)
        ]
        assert compute_loss(perturbed) - compute_loss(weights) == pytest.approx(
            (gradient * step).sum(), rel=1e-2
        )


def test_cnn_scores_full_text_independently_of_batch(network):
    good = generate_text(500, 300)
    bad = generate_text(501, 3000).upper()
    texts = [good, bad, f"{good} {bad}", ""]
    batch_scores = network.probabilities(pa.array(texts))
    assert (batch_scores[:3] > 0.5).tolist() == [True, False, False]
    individual_scores = [network.probabilities(pa.array([text]))[0] for text in texts]
    assert batch_scores == pytest.approx(individual_scores, abs=1e-5)


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word: str) -> Counter:
        padded = f" {word.replace('-', '')} "
        features = Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= subsequences.MAX_SKIPPED:
                features[padded[i] + padded[j] + padded[k]] += subsequences.DECAY ** (
                    k - i - 2
                )
        return features

    def dot(left: str, right: str) -> float:
        return sum(
            weight * extract_features(right)[subseq]
            for subseq, weight in extract_features(left).items()
        )

    words = ["nitwit", "nit-wit", "nixtwit", "aaaaaaa", "a", "über", "мир"]
    expected = [
        [dot(a, b) / (dot(a, a) * dot(b, b)) ** 0.5 for b in words] for a in words
    ]
    kernel = subsequences.SubsequenceKernel(words)
    assert kernel(words) == pytest.approx(np.array(expected))
    assert not kernel(["", "--"]).any()
    embeddings = kernel(words) @ toxicity.nystrom_map(kernel(words))
    assert embeddings @ embeddings.T == pytest.approx(kernel(words))


def test_svm_finds_maximum_margin_boundary():
    points = np.array([[-9.0], [-1.0], [1.0], [2.0]])
    labels = np.array([-1, -1, 1, 1])
    weights, bias = toxicity.fit_linear_svm(points, labels, np.full(4, 1e6))
    assert (weights[0], bias) == pytest.approx((1, 0), abs=1e-4)


@pytest.mark.parametrize(
    "insult",
    [
        *INSULTS,
        "NITWIT!",
        "n i t w i t",
        "b.l.o.c.k.h.e.a.d",
        "blockxhead",
        "wrettched",
    ],
)
def test_detects_plain_and_obfuscated_insults(machine, insult):
    text = insert_insult(generate_text(900, 60), insult, seed=1)
    assert toxicity.ToxicityScorer(machine)(pa.array([text]))[0].as_py() >= 0.7


def test_unseen_clean_texts_have_low_toxicity(machine):
    texts = [
        *(generate_text(seed, 200) for seed in range(1000, 1100)),
        "The head of the block.",
    ]
    assert max(toxicity.ToxicityScorer(machine)(pa.array(texts)).to_pylist()) < 0.3


def test_detects_toxicity_in_very_long_texts(recorded):
    scorer, clean = recorded
    # Synthetic toxic text with one insult every 60 words.
    toxic = list(clean)
    toxic[::60] = ["idiot", "moron", "scum", "trash"] * 1250
    texts = [" ".join(words) for words in (clean, clean * 5, toxic, toxic * 5)]
    scores = scorer(pa.array(texts)).to_pylist()
    assert max(scores[:2]) < 0.7 <= min(scores[2:])
    assert scores[3] == pytest.approx(scores[2], abs=1e-3)


def test_toxicity_increases_with_insult_frequency(recorded):
    scorer, _ = recorded
    # Synthetic texts with equal word counts.
    texts = ["idiot " * count + "the " * (3000 - count) for count in (1, 10, 100)]
    low_score, mid_score, high_score = scorer(pa.array(texts)).to_pylist()
    assert low_score < mid_score < high_score and low_score < 0.7 <= high_score


def test_detects_toxic_passage_embedded_in_clean_text(recorded):
    scorer, clean = recorded
    # Synthetic toxic passage.
    passage = clean[:1200]
    passage[::60] = ["idiot", "moron", "scum", "trash"] * 5
    texts = [
        " ".join(clean[:offset] + passage + clean[offset:])
        for offset in (0, 149_400, 300_000)
    ]
    scores = scorer(pa.array(["", texts[0], "the end", *texts[1:]])).to_numpy()
    assert (scores >= 0.7).tolist() == [False, True, False, True, True]


@pytest.mark.parametrize("labels", [[], [0, 0], [1, 1]])
def test_training_handles_empty_and_single_class_data(labels):
    examples = Examples.of(["", "some words"][: len(labels)], labels)
    unseen = pa.array(["", "other text"])
    assert (
        max(
            toxicity.ToxicityScorer(toxicity.train_toxicity(examples))(
                unseen
            ).to_pylist()
        )
        < 0.5
    )
    assert np.isfinite(
        byte_cnn.train_network(examples, steps=2).probabilities(unseen)
    ).all()


def test_scores_edge_case_long_and_duplicate_rows(spark, network, machine):
    long_text = f"{generate_text(7, 1000)} " * 350 + "blockhead nitwit wretched"
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "y" * 100_000, (99, long_text), (99, long_text)]
    )
    score_columns = byte_cnn.quality_score("text", network), toxicity.toxicity_score(
        "text", machine
    )
    scores = [
        row[1:]
        for row in collect_sorted_by_id(docs_df.select("doc_id", *score_columns))
    ]
    assert all(0 <= score <= 1 for row in scores for score in row)
    assert scores[0] == pytest.approx(scores[1]) and scores[0][1] == 0
    assert scores[-1] == scores[-2] and min(scores[-1]) >= 0.7
