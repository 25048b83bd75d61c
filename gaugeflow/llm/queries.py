"""Queries that run each corpus operator over a full table, returning one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gaugeflow.llm import pieces, pii, token_files, warc
from gaugeflow.llm.byte_cnn import quality_score
from gaugeflow.llm.corpus import (
    BYTE_PAIR_TOKENIZER,
    EOS_ID,
    QUALITY_THRESHOLD,
    SENTENCEPIECE_MODEL,
    TOXICITY_THRESHOLD,
    Corpus,
)
from gaugeflow.llm.decontamination import find_leaks
from gaugeflow.llm.divergence import apply_quality_rules, fit_profiles
from gaugeflow.llm.examples import is_held_out
from gaugeflow.llm.fragments import resolve_tokenizer_path
from gaugeflow.llm.licenses import LICENSE_NAMES, scan_licenses
from gaugeflow.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from gaugeflow.llm.pii_labelers import PII_KINDS
from gaugeflow.llm.toxicity import toxicity_score
from gaugeflow.sources.scratch import ScratchFolder


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being high quality with the byte-level CNN."""
    corpus = Corpus(spark, sf_dir)
    return _classify_documents(
        corpus, quality_score("text", corpus.quality_network()), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with the subsequence-kernel model."""
    corpus = Corpus(spark, sf_dir)
    return _classify_documents(
        corpus, toxicity_score("text", corpus.toxicity_model()), TOXICITY_THRESHOLD
    )


def _classify_documents(corpus: Corpus, score: Column, threshold: float) -> DataFrame:
    return (
        corpus.read("documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    model = pieces.PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    documents = Corpus(spark, sf_dir).read("documents")
    round_tripped = documents.select(
        "doc_id", pieces.round_trip("text", model).alias("both")
    )
    return round_tripped.select("doc_id", "both.*").select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licenses each document mentions. Base columns count only exact license names."""
    names = [notice.phrase for notice in LICENSE_NAMES]
    exact_matches = F.filter(
        "matches", lambda match: (match.edits == 0) & match.notice.isin(names)
    )
    return scan_licenses(Corpus(spark, sf_dir).read("documents")).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches.first_word).alias("first_word"),
        array_max(exact_matches.first_word).alias("last_word"),
        array_join(array_sort(array_distinct(exact_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
        _format_spans(col("matches"), "label").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives and read them back. Large duplicates become revisit records."""
    scratch_dir = ScratchFolder(spark).until_exit().path
    warc.write_archives(Corpus(spark, sf_dir).read("pages"), scratch_dir)
    return warc.read_archives(spark, scratch_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's repetition counts, language profile divergences and keep flag."""
    documents = Corpus(spark, sf_dir).read("documents")
    return apply_quality_rules(documents, fit_profiles(documents))


def pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those flagged `certain`."""
    documents = Corpus(spark, sf_dir).read("documents")
    spans = pii.detect_pii_spans("text", pii.fit_span_model(documents))
    certain_spans = F.filter("found", lambda span: span.certain)

    def count_spans(name: str) -> Column:
        kind_spans = F.filter(certain_spans, lambda span: span.kind == name)
        return size(kind_spans).cast("long").alias(f"n_{name}")

    return documents.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(count_spans(kind.name) for kind in PII_KINDS if kind.strict),
        sha2(_format_spans(certain_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("found"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, name: str) -> Column:
    parts = transform(
        spans, lambda span: concat_ws(":", span[name], span.start, span.end)
    )
    return array_join(parts, ",")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write rANS-encoded token files and read back each document's offset, length and checksum."""
    documents = Corpus(spark, sf_dir).read("documents")
    scratch_dir = ScratchFolder(spark).until_exit().path
    token_files.write_tokens(
        documents, scratch_dir, resolve_tokenizer_path(BYTE_PAIR_TOKENIZER), EOS_ID
    )
    return token_files.read_tokens(spark, scratch_dir, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at 80 percent Jaccard similarity of two-word shingles."""
    return find_duplicate_groups(
        Corpus(spark, sf_dir).read("documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and minimum edit distance."""
    corpus = Corpus(spark, sf_dir)
    return find_leaks(corpus.read("documents"), corpus.read("benchmark")).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.edits").alias("min_edits"),
    )
