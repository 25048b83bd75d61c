"""Tests for each query and the pipeline on the recorded corpus and on an empty corpus."""

import hashlib
import inspect
import re
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from gaugeflow.llm import queries
from gaugeflow.llm.corpus import BYTE_PAIR_TOKENIZER, SENTENCEPIECE_MODEL
from gaugeflow.llm.fragments import resolve_tokenizer_path
from gaugeflow.llm.licenses import LICENSE_NAMES
from gaugeflow.sources.scratch import materialize
from tests.build import collect_tuples
from tests.llm import plain
from tests.llm.build import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


def column(folder: str, table: str, name: str) -> dict:
    """Return a mapping of row ID to column value, sorted by ID."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return dict(sorted(zip(arrow_table[0].to_pylist(), arrow_table[name].to_pylist())))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(feed_folder):
    return {
        doc_id: text or ""
        for doc_id, text in column(feed_folder, "documents", "text").items()
    }


@pytest.fixture(scope="module")
def piece_library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, feed_folder, texts, query, label
):
    labels = column(feed_folder, "labels", label)
    actual = collect_tuples(query(spark, feed_folder))
    assert [row[:2] for row in actual] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in texts
    ]
    label_pairs = [
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in actual
        if held_out
    ]
    assert (
        np.mean(
            [
                truth == predicted
                for truth, predicted in label_pairs
                if truth is not None
            ]
        )
        >= 0.95
    )


def test_sentencepiece_digests_match_reference(
    spark, feed_folder, texts, piece_library
):
    encoded = piece_library.encode(list(texts.values()), add_eos=True)
    assert collect_tuples(queries.sentencepiece_round_trip(spark, feed_folder)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(piece_library.decode(ids)),
        )
        for doc_id, ids in zip(texts, encoded)
    ]


def test_counts_all_exact_license_name_matches(spark, feed_folder, texts):
    actual = collect_tuples(queries.license_notices(spark, feed_folder))
    for row, text in zip(actual, texts.values(), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain.ascii_lower(text))
        matches = {
            start: name.label
            for name in LICENSE_NAMES
            for start, word in enumerate(words)
            if name.phrase.startswith(word)
            and f"{' '.join(words[start : start + 4])} ".startswith(f"{name.phrase} ")
        }
        bounds = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )
        assert set(matches.values()) <= set(row[6].split(","))


def test_warc_round_trip_preserves_all_pages(spark, feed_folder):
    pages = [
        (page_id, (html or "").encode())
        for page_id, html in column(feed_folder, "pages", "html").items()
    ]
    expected = [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        for page_id, payload in pages
    ]
    assert [
        row[:3] for row in collect_tuples(queries.warc_round_trip(spark, feed_folder))
    ] == expected


def test_quality_rules_match_reference_counts_and_labels(spark, feed_folder, texts):
    actual = collect_tuples(queries.quality_rules(spark, feed_folder))
    assert [row[1:6] for row in actual] == list(
        map(plain.repetition_counts, texts.values())
    )
    labels = column(feed_folder, "labels", "quality")
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        predictions = [
            row[7] for row in actual if not row[6] and labels.get(row[0]) == label
        ]
        assert predictions.count(bool(label)) >= min_recall * len(predictions)


def test_strict_pii_spans_match_reference_patterns(spark, feed_folder, texts):
    actual = collect_tuples(queries.pii_spans(spark, feed_folder))
    for row, text in zip(actual, texts.values(), strict=True):
        spans = plain.certain_spans(text)
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in plain.STRICT_PATTERNS
        ]
        formatted_spans = ["%s:%d:%d" % span for span in spans]
        assert row[1:6] == (*counts, sha256(",".join(formatted_spans)))
        assert set(formatted_spans) <= set(row[6].split(","))


def test_token_file_ids_match_reference_tokenizer(spark, feed_folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_PAIR_TOKENIZER))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    encoded = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = accumulate(map(len, encoded), initial=0)
    assert collect_tuples(queries.token_file_round_trip(spark, feed_folder)) == [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for doc_id, offset, ids in zip(texts, offsets, encoded)
    ]


def test_duplicate_groups_match_brute_force(spark, feed_folder, texts):
    actual = collect_tuples(queries.near_duplicate_groups(spark, feed_folder))
    assert actual == plain.duplicate_groups(texts, 2)


def test_flags_all_documents_containing_benchmark_items(spark, feed_folder, texts):
    items = column(feed_folder, "benchmark", "text").values()
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row[0]
        for row in collect_tuples(queries.benchmark_leaks(spark, feed_folder))
        if row[1]
    }
    assert (
        contaminated_ids
        and contaminated_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(contaminated_ids)
    )


def test_each_stage_processes_previous_stage_output(spark, feed_folder, piece_library):
    docs = with_conflicting_columns(
        spark.read.parquet(f"{feed_folder}/documents.parquet")
    )
    input_dtypes = docs.dtypes
    snapshots = [dict(collect_tuples(docs, "doc_id", "text"))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, feed_folder))
        assert docs.dtypes == input_dtypes
        snapshots.append(dict(collect_tuples(docs, "doc_id", "text")))
    raw, non_toxic, deduplicated, decontaminated, redacted = snapshots

    labels = column(feed_folder, "labels", "toxic")
    correct = [
        (n not in non_toxic) == labels[n]
        for n in labels
        if labels[n] is not None and raw[n]
    ]
    assert np.mean(correct) >= 0.95
    assert list(deduplicated) == [
        row[0] for row in plain.duplicate_groups(non_toxic, 5) if row[3]
    ]
    items = column(feed_folder, "benchmark", "text").values()
    assert not any(
        item in (text or "") for text in decontaminated.values() for item in items
    )
    assert (
        len(decontaminated) > 0.9 * len(deduplicated)
        and redacted.keys() == decontaminated.keys()
    )
    assert not any(map(plain.certain_spans, redacted.values()))
    pii_free = {
        doc_id: text
        for doc_id, text in decontaminated.items()
        if not re.search("[0-9@]", text or "")
    }
    assert pii_free.items() <= redacted.items()
    assert docs.filter("contains(text, '[IP]') AND n_chars != length(text)").isEmpty()
    encoded = collect_tuples(
        corpus_pipeline.encode_pieces(spark, docs, feed_folder), "doc_id", "ids"
    )
    expected = piece_library.encode(
        [text or "" for text in redacted.values()], add_eos=True
    )
    assert encoded == list(zip(redacted, expected))


def test_all_stages_handle_edge_case_long_and_duplicate_rows(spark, feed_folder):
    long_text = " ".join(f"w{n}" for n in range(300_000))
    rows = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (50, generate_text(1, 30))]
    # The email address is synthetic test data.
    docs = documents(spark, [*rows, rows[-1], (51, f"{long_text} a@b.example")])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, feed_folder))
    rows.append((51, f"{long_text} [EMAIL]"))
    assert collect_tuples(docs) == [(*row, None, *CONFLICTING_COLUMNS) for row in rows]
    encoded = collect_tuples(
        corpus_pipeline.encode_pieces(spark, docs, feed_folder), "doc_id", "n_tokens"
    )
    assert len(encoded) == len(rows) and encoded[1:3] == [(0, 1), (1, 1)]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_result(spark, feed_folder, tmp_path, query):
    for table in ("documents", "labels", "benchmark", "pages"):
        arrow_table = pq.read_table(f"{feed_folder}/{table}.parquet")
        pq.write_table(arrow_table.slice(0, 0), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
