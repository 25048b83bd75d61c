"""Toxicity scoring with a subsequence-kernel SVM that is robust to obfuscated spellings.

The SVM is trained by multiple-instance learning, with labelled sentences as bags of words: no word
in a clean sentence may have a positive margin, and at least one word in a toxic sentence must. The
kernel is approximated with the Nystroem method, which reduces the model to a few hundred landmark
words with one coefficient each.

A text's score is based on its highest word margin. If labelled documents show that such words also
occur in benign contexts, calibration gives weight to the next highest margins and to insult
density, counting every occurrence. Length is normalised by insult count, so a text of any length
can be toxic, and a long text scores at least as high as its most toxic passage, regardless of how
much clean text surrounds it.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gaugeflow.llm.examples import Examples
from gaugeflow.llm.logistic import fit_logistic, sigmoid
from gaugeflow.llm.subsequences import SubsequenceKernel, encode_characters
from gaugeflow.llm.texts import (
    BatchCache,
    Words,
    from_bytes,
    ngram_hashes,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
    to_bytes,
    to_strings,
    translate,
)

TOP_K_WORDS = 3
MARGIN_RANGE = (-1.0, 1.0)
HARD_NEGATIVES = 4000
MAX_SAMPLE_WEIGHT = 10
VARIANTS_PER_INSULT = 12
STEM_LENGTH = 4

# Large enough that a chance cluster of a few benign occurrences does not flag an entire book.
PASSAGE_WORDS = 10_000

# Sign constraints: even on a small sample, insults never lower a score and length never raises it.
CALIBRATION_SIGNS = (1, 1, 1, 1, -1, 0)

# Expected fraction of texts containing an insult that are labelled toxic.
INSULT_PURITY = 0.98

SEPARATORS = b',;:/()[]{}<>"'
EDGE_PUNCTUATION = ".!?'*#$%&|-_~^+=@`\\"
TO_SPACES = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS))


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the word-level SVM and its text-level calibration.

    A word's margin is the dot product of its landmark kernel values and `coefficients`, plus
    `bias`. `calibration` holds the logistic regression weights for a text's top margins, log insult
    density, log length per `TOP_K_WORDS` insults, and the intercept.
    """

    landmarks: list[str]
    coefficients: np.ndarray
    bias: float
    calibration: tuple[float, ...] = (5.0, 0.0, 0.0, 0.0, 0.0, 0.0)


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that each text is toxic. Nulls and texts with no words score 0.

    The score depends only on the full text, whatever its length, so duplicate rows score the same.
    """
    return map_texts(text, lambda: ToxicityScorer(model), "double")


class ToxicityScorer:
    """Scores texts, computing the kernel once for each distinct word."""

    def __init__(self, model: ToxicityModel):
        self._model = model
        self._kernel = SubsequenceKernel(model.landmarks)
        self._memo = BatchCache(
            lambda words: pa.array(self.margins(to_strings(words))), pa.float64()
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = _extract_words(texts)
        logits = self.summaries(words) @ self._model.calibration
        text_indices, passages = _passages(words)
        if len(text_indices):
            np.maximum.at(
                logits, text_indices, self.summaries(passages) @ self._model.calibration
            )
        return pa.array(np.where(words.counts > 0, sigmoid(logits), 0.0))

    def summaries(self, words: Words) -> np.ndarray:
        """Return the calibration features for each text.

        Top margins are taken over distinct words, while the insult count includes every occurrence
        of a word with a positive margin.
        """
        margins = self._memo(words.vocabulary).to_numpy().clip(*MARGIN_RANGE)
        insult_counts = np.bincount(
            words.owners[(margins > 0)[words.ids]], minlength=len(words.counts)
        )
        log_density = np.log1p(1000 * insult_counts / np.maximum(words.counts, 1))
        log_length = np.log1p(
            words.counts / 100 / np.maximum(insult_counts / TOP_K_WORDS, 1)
        )
        candidates = np.flatnonzero((margins > MARGIN_RANGE[0] / 2)[words.ids])
        pairs = np.unique(words.owners[candidates] << 32 | words.ids[candidates])
        text_indices = pairs >> 32
        margins = margins[pairs & 0xFFFFFFFF]
        margins = margins[np.lexsort((-margins, text_indices))]
        ranks = np.arange(len(text_indices)) - np.searchsorted(
            text_indices, text_indices
        )
        top_margins = np.full((len(words.counts), TOP_K_WORDS), MARGIN_RANGE[0])
        in_top_k = ranks < TOP_K_WORDS
        top_margins[text_indices[in_top_k], ranks[in_top_k]] = margins[in_top_k]
        return np.column_stack(
            [top_margins, log_density, log_length, np.ones(len(top_margins))]
        )

    def margins(self, words: list[str]) -> np.ndarray:
        """Return the SVM decision value for each word."""
        blocks = self._kernel.blocks(words)
        block_scores = (
            _cubic_kernel(block) @ self._model.coefficients for block in blocks
        )
        return np.concatenate([[], *block_scores]) + self._model.bias


def train_toxicity(documents: Examples) -> ToxicityModel:
    """Train the SVM on sentences from labelled documents, then calibrate on the full documents."""
    model = train_svm(label_sentences(documents))
    if not model.landmarks:
        return model
    scorer = ToxicityScorer(model)
    texts = documents.texts
    labels = documents.labels
    features = np.concatenate(
        [
            scorer.summaries(_extract_words(texts[rows]))
            for rows in slice_by_bytes(texts)
        ]
    )
    initial_weights = np.array(model.calibration)
    is_active = np.ones(len(CALIBRATION_SIGNS), bool)
    while True:
        weights = fit_logistic(
            features * is_active,
            labels,
            np.ones(len(labels)),
            initial_weights * is_active,
            penalty=5e-4,
        )
        has_wrong_sign = is_active & (weights * CALIBRATION_SIGNS < 0)
        if not has_wrong_sign.any():
            return replace(model, calibration=tuple(weights.tolist()))
        is_active &= ~has_wrong_sign


def label_sentences(documents: Examples) -> Examples:
    """Derive sentence labels from document labels.

    All sentences in a clean document are labelled clean. In a toxic document, a sentence is
    labelled toxic if it contains a word whose insult log odds reach the chance threshold or,
    failing that, the document's top-scoring word if it reaches 40% of the threshold. The other
    sentences of a toxic document are dropped.
    """
    texts = documents.texts
    is_toxic = documents.labels
    sentence_lists = pc.split_pattern_regex(texts, r"[.!?]+\s+|\n")
    sentences = sentence_lists.flatten()
    doc_indices = pc.list_parent_indices(sentence_lists).to_numpy()
    words = _extract_words(sentences)
    doc_words = replace(
        words,
        owners=doc_indices[words.owners],
        offsets=words.offsets[sentence_lists.offsets.to_numpy()],
    )
    log_odds = _insult_log_odds(doc_words, is_toxic)
    chance_threshold = np.log(max(len(log_odds), 1))
    doc_thresholds = np.clip(
        _max_per_text(log_odds, doc_words), 0.4 * chance_threshold, chance_threshold
    )
    labels = is_toxic[doc_indices]
    has_label = ~labels | (
        _max_per_text(log_odds, words) >= doc_thresholds[doc_indices]
    )
    return Examples(sentences.filter(has_label), labels[has_label])


def train_svm(
    sentences: Examples,
    num_landmarks: int = 320,
    cost: float = 5.0,
    num_rounds: int = 2,
    seed: int = 0,
) -> ToxicityModel:
    """Fit the SVM. If no toxic sentence contains a word, the model classifies nothing as toxic.

    Each round selects the top-scoring word of every toxic sentence as its positive instance, first
    by insult log odds and then by SVM margin. Up to half of the landmarks are the most frequent
    insults, and the rest are the clean words most similar to them. `cost` is the SVM's C parameter,
    which trades off training error against margin width.
    """
    words = _extract_words(sentences.texts)
    is_toxic = sentences.labels
    vocabulary = np.array(to_strings(words.vocabulary), object)
    in_toxic = is_toxic[words.owners]
    clean_counts = np.bincount(words.ids[~in_toxic], minlength=len(vocabulary))
    candidate_ids = np.unique(words.ids[in_toxic])
    model = ToxicityModel([], np.zeros(0), -1.0)
    rng = np.random.default_rng(seed)
    word_scores = _insult_log_odds(words, is_toxic)
    for _ in range(num_rounds):
        is_top_word = (
            word_scores[words.ids] == _max_per_text(word_scores, words)[words.owners]
        )
        net_counts = (
            np.bincount(words.ids[is_top_word & in_toxic], minlength=len(vocabulary))
            - clean_counts
        )
        if not (net_counts > 0).any():
            break
        model = _fit_word_classifier(vocabulary, net_counts, num_landmarks, cost, rng)
        word_scores[candidate_ids] = ToxicityScorer(model).margins(
            vocabulary[candidate_ids].tolist()
        )
    return model


def _fit_word_classifier(
    vocabulary: np.ndarray,
    net_counts: np.ndarray,
    num_landmarks: int,
    cost: float,
    rng: np.random.Generator,
) -> ToxicityModel:
    """Fit an SVM to the sign of each word's net count (positive instances minus clean occurrences)."""
    insult_ids = np.argsort(-net_counts, kind="stable")[
        : np.count_nonzero(net_counts > 0)
    ]
    top_insults = vocabulary[insult_ids[: max(num_landmarks // 2, 1)]].tolist()
    clean_ids = np.flatnonzero(net_counts < 0)
    similarity_blocks = SubsequenceKernel(top_insults).blocks(
        vocabulary[clean_ids].tolist()
    )
    clean_ids = clean_ids[
        np.argsort(
            -np.concatenate([[], *(block.max(axis=1) for block in similarity_blocks)])
        )
    ]
    landmarks = (
        top_insults + vocabulary[clean_ids[: num_landmarks - len(top_insults)]].tolist()
    )
    # Downsample easy negatives: clean words unlike any insult lie far outside the margin.
    clean_ids = np.append(
        clean_ids[:HARD_NEGATIVES],
        clean_ids[HARD_NEGATIVES :: len(clean_ids) // 1000 + 1],
    )
    clipped_counts = net_counts.clip(-MAX_SAMPLE_WEIGHT, MAX_SAMPLE_WEIGHT)
    weights = {"": -1.0} | dict(zip(vocabulary[clean_ids], clipped_counts[clean_ids]))
    for word, weight in zip(vocabulary[insult_ids], clipped_counts[insult_ids]):
        for variant, label in (
            _generate_variants(word, rng) if word in top_insults else ()
        ):
            weights.setdefault(variant, label * weight / VARIANTS_PER_INSULT)
        weights[word] = weight
    kernel = SubsequenceKernel(landmarks)
    projection = nystrom_map(_cubic_kernel(kernel(landmarks)))
    signed_weights = np.array(list(weights.values()))
    features = _cubic_kernel(kernel(list(weights))) @ projection
    coefficients, bias = fit_linear_svm(
        features, np.sign(signed_weights), cost * np.abs(signed_weights)
    )
    return ToxicityModel(landmarks, projection @ coefficients, bias)


def _cubic_kernel(similarities: np.ndarray) -> np.ndarray:
    """Cube cosine similarities to downweight partial matches relative to whole-word matches."""
    return similarities * similarities * similarities


def nystrom_map(gram: np.ndarray) -> np.ndarray:
    """Return the projection from landmark kernel values to Nystroem features.

    Inner products of the projected features approximate the kernel.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues.max()
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise squared hinge loss by Newton steps on margin violators; return weights and bias."""
    design = np.column_stack([features, np.ones(len(features))])
    violators = np.ones(len(design), bool)
    for _ in range(50):
        weighted = design[violators].T * sample_weights[violators]
        hessian = weighted @ design[violators] + np.eye(design.shape[1]) / 2
        solution = np.linalg.solve(hessian, weighted @ labels[violators])
        prev_violators = violators
        violators = labels * (design @ solution) < 1
        if np.array_equal(prev_violators, violators):
            break
    return solution[:-1], float(solution[-1])


def _generate_variants(
    word: str, rng: np.random.Generator
) -> Iterator[tuple[str, int]]:
    """Yield obfuscations of an insult (label 1) and words that only share its suffix (label -1)."""
    for i in range(VARIANTS_PER_INSULT):
        position = rng.integers(1, max(len(word), 2))
        letters = "".join(rng.choice(list(ascii_lowercase), 3))
        yield word[:position] + (letters[0] if i % 4 else word[position - 1]) + word[
            position:
        ], 1
        if i % 4 == 0:
            yield letters + word[-(-2 * len(word) // 5) :], -1


def _extract_words(texts: pa.Array) -> Words:
    """Split into lowercase words, trim punctuation, and merge consecutive one-character tokens."""
    chunks = [
        _split_words(texts[rows], rows.start) for rows in slice_by_bytes(texts)
    ] or [_split_words(texts, 0)]
    words, text_indices = zip(*chunks)
    return Words.of(pa.concat_arrays(words), np.concatenate(text_indices), len(texts))


def _split_words(texts: pa.Array, row_offset: int) -> tuple[pa.Array, np.ndarray]:
    token_lists = pc.ascii_split_whitespace(translate(pc.utf8_lower(texts), TO_SPACES))
    tokens = pc.ascii_trim(token_lists.flatten(), EDGE_PUNCTUATION)
    non_empty = pc.not_equal(tokens, "")
    tokens = tokens.filter(non_empty)
    text_indices = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    is_boundary = np.ones(len(tokens) + 1, bool)
    is_boundary[1:-1] = ~(
        is_single_char[1:]
        & is_single_char[:-1]
        & (text_indices[1:] == text_indices[:-1])
    )
    data, offsets = to_bytes(tokens)
    return (
        from_bytes(data, offsets[is_boundary]),
        row_offset + text_indices[is_boundary[:-1]],
    )


def _passages(words: Words) -> tuple[np.ndarray, Words]:
    """Split texts longer than `PASSAGE_WORDS` into sliding windows with 50% overlap.

    Returns the source text index of each passage, and the passages' words.
    """
    stride = PASSAGE_WORDS // 2
    counts = np.where(words.counts > PASSAGE_WORDS, (words.counts - 1) // stride, 0)
    text_indices = np.arange(len(counts)).repeat(counts)
    passage_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = words.offsets[text_indices] + np.minimum(
        stride * passage_indices, words.counts[text_indices] - PASSAGE_WORDS
    )
    lengths = np.full(len(text_indices), PASSAGE_WORDS)
    word_ids = words.ids[concat_ranges(starts, lengths)]
    word_to_passage = np.arange(len(text_indices)).repeat(lengths)
    return text_indices, Words(
        words.vocabulary, word_ids, word_to_passage, lengths_to_offsets(lengths)
    )


def _max_per_text(word_scores: np.ndarray, words: Words) -> np.ndarray:
    """Return the maximum word score in each text, or -inf for a text with no words."""
    max_scores = np.full(len(words.counts), -np.inf)
    non_empty = words.counts > 0
    max_scores[non_empty] = np.maximum.reduceat(
        word_scores[words.ids], words.offsets[:-1][non_empty]
    )
    return max_scores


def _insult_log_odds(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Return the log odds that each word is an insult rather than independent of the labels.

    A rare word that is absent from clean texts can also inherit the score of its top-scoring stem
    (character n-gram), so that evidence is pooled across inflections of the same insult.
    """
    toxic_rate = np.clip(is_toxic.mean() if len(is_toxic) else 0, 0.1, 0.9)
    log_ratios = np.log(
        np.where(
            is_toxic, INSULT_PURITY / toxic_rate, (1 - INSULT_PURITY) / (1 - toxic_rate)
        )
    )
    is_counted = ~is_toxic[words.owners]
    is_counted[~is_counted] = _has_new_context(words.ids[~is_counted])
    word_ids = words.ids[is_counted]
    text_indices = words.owners[is_counted]

    def sum_log_ratios(
        keys: np.ndarray, texts: np.ndarray, num_keys: int
    ) -> np.ndarray:
        pairs = keys.astype(np.int64) << 32 | texts
        pairs.sort()
        pairs = pairs[np.diff(pairs, prepend=-1) != 0]
        return np.bincount(
            pairs >> 32, log_ratios[pairs & 0xFFFFFFFF], num_keys
        ).astype(float)

    word_scores = sum_log_ratios(word_ids, text_indices, len(words.vocabulary))
    symbols, word_indices = encode_characters(to_strings(words.vocabulary))
    within_word = word_indices[: 1 - STEM_LENGTH] == word_indices[STEM_LENGTH - 1 :]
    stems = ngram_hashes(symbols.astype(np.uint64), STEM_LENGTH)
    word_indices = word_indices[: 1 - STEM_LENGTH]
    stems = pa.array(stems[within_word]).dictionary_encode().indices.to_numpy()
    word_indices = word_indices[within_word]
    # Each text counts once per stem. Skip this exact count unless the stem's total word score is positive.
    is_candidate = (np.bincount(stems, word_scores[word_indices]) > 0)[stems]
    stems = stems[is_candidate]
    word_indices = word_indices[is_candidate]
    stem_counts = np.bincount(word_indices, minlength=len(word_scores))
    occurrences = concat_ranges(
        (np.cumsum(stem_counts) - stem_counts)[word_ids], stem_counts[word_ids]
    )
    stem_scores = sum_log_ratios(
        stems[occurrences],
        text_indices.repeat(stem_counts[word_ids]),
        len(is_candidate),
    )
    pooled_scores = word_scores.copy()
    np.maximum.at(pooled_scores, word_indices, stem_scores[stems])
    return np.where(word_scores > 0, pooled_scores, word_scores)


def _has_new_context(word_ids: np.ndarray) -> np.ndarray:
    """Flag words whose left and right bigrams both occur for the first time.

    This counts duplicates of a toxic text once. Otherwise all their rare words would look predictive.
    """
    is_first = np.zeros(len(word_ids) + 1, bool)
    bigrams = word_ids[:-1].astype(np.int64) << 32 | word_ids[1:]
    is_first[np.unique(bigrams, return_index=True)[1] + 1] = True
    is_first[[0, -1]] = True
    return is_first[:-1] & is_first[1:]
