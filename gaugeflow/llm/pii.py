"""Finding personal data by weak supervision, with no labelled example.

Regex, gazetteer and context labelers vote on candidate spans. Expectation-maximisation estimates
from their agreement how reliable each is, which gives every candidate a probability. A logistic
classifier is trained on those probabilities, over the votes and traits of the span, and decides.

The corpus is touched only by SQL functions. Fitting needs just the count of each combination of
votes and traits, of which there is a fixed, small number however large the corpus is.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    element_at,
    exp,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from gaugeflow.llm.arrays import let, prefix_scan
from gaugeflow.llm.logistic import fit_logistic, log_odds, sigmoid
from gaugeflow.llm.pii_labelers import PII_KINDS, LABELERS, TRAITS, find_candidate_spans
from gaugeflow.llm.texts import sanitize_text

PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 10

# Agreement alone cannot tell right from wrong, so labelers are held to be better than chance, and
# no kind's candidates to be so one-sided that votes stop mattering.
RELIABILITY_RANGE = (0.6, 0.99)
BASE_RATE_RANGE = (0.2, 0.45)

FEATURE_COUNT = 1 + len(LABELERS) + sum(TRAITS.values())
TRAIT_OFFSETS = (1 + len(LABELERS) + np.cumsum([0, *TRAITS.values()])[:-1]).tolist()


@dataclass(frozen=True)
class SpanModel:
    """For each of the `KINDS`: how often each labeler is right, and the classifier's weights."""

    reliabilities: np.ndarray
    weights: np.ndarray


def fit_span_model(documents: DataFrame) -> SpanModel:
    """Learn from the candidates of all documents. A kind without any goes by majority vote."""
    counted = (
        documents.select(inline(find_candidate_spans(sanitize_text("text"))))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    reliabilities, weights = [], []
    for kind in range(len(PII_KINDS)):
        rows = sorted(row for row in counted if row.kind == kind)
        votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
        traits = np.array([row.traits for row in rows], int).reshape(-1, len(TRAITS))
        counts = np.array([row["count"] for row in rows], float)
        reliability, chances = estimate_reliabilities(votes, counts)
        reliabilities.append(reliability)
        weights.append(
            _train_classifier(_build_features(votes, traits), chances, counts)
        )
    return SpanModel(np.array(reliabilities), np.array(weights))


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, rounds: int = 100
) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and each row's chance of being a true span."""
    reliability = np.full(votes.shape[1], PRIOR_RELIABILITY)
    base_rate = BASE_RATE_RANGE[1]
    for _ in range(rounds):
        chances = sigmoid(log_odds(base_rate) + votes @ log_odds(reliability))
        right = (counts * chances) @ (votes > 0) + (counts * (1 - chances)) @ (
            votes < 0
        )
        cast = counts @ abs(votes)
        reliability = (right + PRIOR_VOTES * PRIOR_RELIABILITY) / (cast + PRIOR_VOTES)
        reliability = reliability.clip(*RELIABILITY_RANGE)
        base_rate = np.clip(
            (counts @ chances + 1) / (counts.sum() + 2), *BASE_RATE_RANGE
        )
    return reliability, chances


def detect_pii_spans(text: Column | str, model: SpanModel) -> Column:
    """The spans of personal data in a whole text, by start and then in the order of `KINDS`.

    Each has `kind`, `start` and `end` (exclusive, in code points), the classifier's `probability`,
    and whether it is `certain`: a valid span of a strict kind, which stays in any case. Spans of
    different kinds may overlap. A null or empty text has none.
    """
    weights = array(*(lit(row) for row in model.weights))
    names = lit([kind.name for kind in PII_KINDS])

    def judge(span: Column) -> Column:
        own = weights[span.kind]
        logit = own[0] + sum(own[1 + n] * span.votes[n] for n in range(len(LABELERS)))
        logit += sum(
            own[offset + span.traits[n]] for n, offset in enumerate(TRAIT_OFFSETS)
        )
        return struct(
            names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            (1 / (1 + exp(-logit))).alias("probability"),
            span.certain.alias("certain"),
        )

    judged = transform(sort_array(find_candidate_spans(sanitize_text(text))), judge)
    return F.filter(judged, lambda span: span.certain | (span.probability > 0.5))


def redact(text: Column | str, model: SpanModel) -> Column:
    """A text with each span replaced by its kind, as in `[EMAIL]`; a null text stays null.

    Overlapping spans are replaced as one, under the kind of the first.
    """
    text = col(text) if isinstance(text, str) else text

    def rewrite(spans: Column, characters: Column, covered: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def up_to(span: Column, n: Column) -> Column:
            mark = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= covered[n], concat(between(covered[n], span.start), mark)
            )

        rest = between(element_at(covered, -1), size(characters))
        return concat(array_join(transform(spans, up_to), ""), rest)

    def replace(spans: Column) -> Column:
        parts = struct(
            split(sanitize_text(text), "").alias("characters"),
            prefix_scan(spans.end, lambda reach, end: greatest(reach, end)).alias(
                "covered"
            ),
        )
        rewritten = let(
            parts, lambda part: rewrite(spans, part.characters, part.covered)
        )
        return when(size(spans) > 0, rewritten).otherwise(text)

    return let(detect_pii_spans(text, model), replace)


def _build_features(votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
    features = np.zeros((len(votes), FEATURE_COUNT))
    features[:, 0], features[:, 1 : 1 + len(LABELERS)] = 1, votes
    np.put_along_axis(features, traits + TRAIT_OFFSETS, 1, axis=1)
    return features


def _train_classifier(
    features: np.ndarray, chances: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Logistic regression on soft labels, drawn towards majority vote where the data is silent."""
    start = np.zeros(FEATURE_COUNT)
    start[0] = log_odds(BASE_RATE_RANGE[1])
    start[1 : 1 + len(LABELERS)] = log_odds(PRIOR_RELIABILITY)
    return fit_logistic(features, chances, counts, start, penalty=1e-3)
