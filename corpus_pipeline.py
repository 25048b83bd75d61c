"""Preprocess raw documents into token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing
the labels and the benchmark. Stages read only `doc_id` and `text`; other columns pass through
unchanged, regardless of name. Texts are processed in full. Null and empty texts pass every filter,
and empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from gaugeflow.llm import pieces, pii
from gaugeflow.llm.corpus import SENTENCEPIECE_MODEL, TOXICITY_THRESHOLD, Corpus
from gaugeflow.llm.decontamination import drop_contaminated
from gaugeflow.llm.fragments import resolve_tokenizer_path
from gaugeflow.llm.near_duplicates import drop_duplicates
from gaugeflow.llm.toxicity import toxicity_score
from gaugeflow.session import build_session
from gaugeflow.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep rows below the toxicity threshold, using a model trained on the corpus labels."""
    return docs.filter(
        toxicity_score("text", Corpus(spark, corpus_dir).toxicity_model())
        < TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the lowest-ID row per cluster."""
    return drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or edited copy of a benchmark item."""
    return drop_contaminated(docs, Corpus(spark, corpus_dir).read("benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars` where the text changed. No rows are dropped."""
    redacted_text = pii.redact("text", pii.fit_span_model(docs))
    redacted_df = docs.select(struct("*").alias("old"), redacted_text.alias("redacted"))
    updated_row = col("old").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = expr("if(redacted != old.text, length(redacted), old.n_chars)")
        updated_row = updated_row.withField("n_chars", n_chars)
    return redacted_df.select(updated_row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize with SentencePiece and return `doc_id`, `n_tokens` and EOS-terminated `ids`."""
    token_ids = pieces.encode(
        "text", pieces.PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    )
    encoded_df = docs.select("doc_id", token_ids.alias("ids"))
    return encoded_df.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet in the shared directory."""
    docs = Corpus(spark, corpus_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the ids, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
