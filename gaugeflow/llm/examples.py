"""Labelled examples for the classifiers: a holdout split and a size-limited training sample."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, octet_length, xxhash64

from gaugeflow.llm.texts import sanitize_text
from gaugeflow.session import cached


@dataclass(frozen=True)
class Examples:
    """Texts and their binary labels."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def of(cls, texts: list[str], labels: list[int]) -> "Examples":
        """Create examples from lists of texts and labels."""
        return cls(pa.array(texts, pa.string()), np.array(labels, bool))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the holdout set, the third excluded from all training."""
    return crc32(col(id_col).cast("string")) % 3 == 1


def sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int = 3000,
    max_bytes: int = 8 << 20,
) -> Examples:
    """Sample up to `max_rows` untruncated, labelled texts totalling at most `max_bytes`.

    Rows are sampled by a hash of their id, so the result does not depend on partitioning. Holdout
    rows and rows with a null id, label or text are excluded. Texts are deduplicated, and
    conflicting labels resolve to 1. The documents are scanned once and not shuffled.
    """
    sampled_labels_df = (
        labels.filter(~is_held_out() & col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int") == 1).alias("label"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    texts_df = documents.filter("text IS NOT NULL").select("doc_id", "text")
    labelled_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").select(
        xxhash64("doc_id", "text").alias("key"),
        sanitize_text("text").alias("text"),
        "label",
    )
    with cached(labelled_df):
        keys, remaining_bytes = [], max_bytes
        for key, size in sorted(
            labelled_df.select("key", octet_length("text")).distinct().collect()
        ):
            if size <= remaining_bytes:
                keys.append(key)
                remaining_bytes -= size
        selected_df = labelled_df.filter(
            expr(f"key IN ({', '.join(map(str, keys)) or 'NULL'})")
        )
        agg_exprs = F.max("label").alias("label"), F.min("key").alias("key")
        sample_df = selected_df.groupBy("text").agg(*agg_exprs)
        table = sample_df.toArrow().sort_by("key")
    return Examples(
        table["text"].combine_chunks(), table["label"].to_numpy().astype(bool)
    )
