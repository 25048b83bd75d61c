"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification.

A bucket may hold a large share of the corpus, so all-pairs comparison within buckets is avoided:

1. Documents with identical shingle sets are linked to one representative, and only that
   representative is processed further.
2. Each bucket member is verified against one pivot: the member with the most collisions, which is
   therefore central to its group. This fully connects most buckets.
3. If a bucket still spans several components, prefix filtering finds the remaining edges exactly,
   checking only the few pairs that share one of their rarest shingles.

The resulting components match those from verifying every pair in every bucket, or are larger
because they include edges that banding alone would have missed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    max_by,
    row_number,
    size,
    struct,
    xxhash64,
)

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.shingles import are_similar, shingle_hashes, minhash_sketch
from gaugeflow.llm.skew import salted_join, with_group_aggregates
from gaugeflow.llm.texts import sanitize_text
from gaugeflow.sources.scratch import materialize

MAX_BROADCAST_IDS = 2_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingles have Jaccard similarity >= `percent`.

    MinHash signatures have `bands` * `rows` values. The defaults miss about one in 80,000 pairs at
    exactly 80 percent, and one in 100 million at 85. A lower `percent` needs fewer `rows`.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 48
    rows: int = 7
    seed: int = 0


def find_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a near-duplicate group.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`.

    Null texts and texts without words match nothing. Rows that share an id are treated as one
    document with the edges of all their texts. Rows with a null id are kept and have no component.
    Texts are never truncated, other columns are not read, and empty input gives empty output.
    """
    shingle_size = config.shingle_words
    bands = config.bands
    rows = config.rows
    sketch_col = minhash_sketch("text", shingle_size, bands, rows, config.seed).alias(
        "sketch"
    )
    sketches = materialize(
        documents.select("doc_id", sketch_col).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    exact_edges = with_group_aggregates(
        valid_sketches.select("doc_id", "fingerprint"),
        "fingerprint",
        "doc_id",
        other=(F.min, "doc_id"),
    )
    buckets = _find_shared_buckets(valid_sketches)
    texts = _lookup_texts(documents, buckets.select("doc_id"))
    pivot_pairs = buckets.select("doc_id", col("pivot").alias("other")).filter(
        "doc_id != other"
    )
    pivot_edges = _verify_pairs(pivot_pairs.distinct(), texts, config)
    roots = connected_components(
        pivot_edges.unionByName(exact_edges.select("doc_id", "other"))
    )
    roots = roots.withColumnRenamed("node", "doc_id")

    unresolved = texts.join(_find_unresolved_documents(buckets, roots), "doc_id")
    cross_edges = _verify_pairs(_prefix_filter_pairs(unresolved, config), texts, config)
    merged_roots = connected_components(cross_edges.select("root", "other_root")).toDF(
        "root", "merged"
    )
    assignments = _with_roots(sketches.select("doc_id", "n_shingles"), roots)
    component_id = coalesce("merged", "root")
    return salted_join(assignments, merged_roots, "root", "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest id in each group.

    If several rows share that id, keep one whose text sorts last.
    """
    duplicates = materialize(
        find_duplicate_groups(documents, config)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_rows = documents.join(
        _broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    deduplicated = (
        documents.join(
            _broadcast_if_small(duplicates.filter("kept").select("doc_id")),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(max_by(struct("*"), sanitize_text("text")).alias("row"))
    )
    return unique_rows.unionByName(deduplicated.select("row.*")).to(
        documents.schema.toNullable()
    )


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast materialized ids if there are few enough, so the join need not shuffle texts."""
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _lookup_texts(documents: DataFrame, ids: DataFrame) -> DataFrame:
    matched = documents.join(
        _broadcast_if_small(materialize(ids.distinct())), "doc_id", "left_semi"
    )
    return materialize(
        matched.select("doc_id", sanitize_text("text").alias("text")).distinct()
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "doc_id", "left").withColumn(
        "root", coalesce("root", "doc_id")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return `bucket`, `doc_id` and `pivot` for each representative in a multi-member bucket."""
    members = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands"))
        .select("doc_id", explode("bands").alias("bucket"))
    )
    # Materialize first: AQE only splits a skewed key when both join inputs are plain shuffles.
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    collisions = F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    members = materialize(
        members.join(shared_buckets, "bucket").withColumn("collisions", collisions)
    )
    pivot_agg = (F.max, struct("collisions", "doc_id"))
    return materialize(
        with_group_aggregates(members, "bucket", "doc_id", centre=pivot_agg).select(
            "bucket", "doc_id", col("centre.doc_id").alias("pivot")
        )
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the (`doc_id`, `other`) pairs whose exact Jaccard similarity meets the threshold."""
    other_texts = texts.toDF("other", "other_text")
    text_pairs = salted_join(pairs, other_texts, "other", "doc_id").join(
        texts, "doc_id"
    )
    is_similar = are_similar("text", "other_text", config.shingle_words, config.percent)
    return text_pairs.filter(is_similar).drop("text", "other_text")


def _find_unresolved_documents(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """Return documents that share a bucket with another component, ignoring the bucket's pivot.

    Each row has its `root` and a `weight`: the number of unresolved documents in that component.
    """
    members = _with_roots(buckets.filter("doc_id != pivot"), roots)
    root_bounds = {"low": (F.min, "root"), "high": (F.max, "root")}
    with_bounds = with_group_aggregates(members, "bucket", "doc_id", **root_bounds)
    unresolved = with_bounds.filter("low < high").select("doc_id", "root").distinct()
    return with_group_aggregates(unresolved, "root", "doc_id", weight=(F.sum, lit(1)))


def _prefix_filter_pairs(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate cross-component candidate pairs by prefix filtering, with no false negatives.

    Shingles are ordered by ascending frequency. Two sets have no overlap before their first common
    shingle, so each suffix from that point (of length `remains`) must cover the required overlap.
    This only holds near the start of both sets, where shingles are rare. Shared boilerplate sorts
    last and generates no candidates.
    """
    percent = config.percent

    def can_meet_threshold(remaining: str, other_size: str) -> Column:
        return expr(
            f"{100 + percent} * {remaining} >= {percent} * (size + {other_size})"
        )

    shingles = shingle_hashes("text", config.shingle_words).alias("shingles")
    shingle_sets = documents.select(
        "doc_id", "root", "weight", xxhash64("text").alias("variant"), shingles
    )
    postings = materialize(shingle_sets).select(
        "*",
        size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    postings = postings.drop("shingles")
    shingle_counts = materialize(
        postings.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "shingle"
    )
    prefixes = materialize(
        postings.join(shingle_counts, "shingle")
        .withColumn("remains", row_number().over(frequency_window).cast("long"))
        .filter(f"100 * remains >= {percent} * size")
        .drop("variant", "count")
    )
    aggregates = {
        "least_size": (F.min, "size"),
        "heaviest": (F.max, struct("weight", "root")),
    }
    prefixes = with_group_aggregates(prefixes, "shingle", "doc_id", **aggregates)
    prefixes = materialize(prefixes.filter(can_meet_threshold("remains", "least_size")))
    # Exclude each shingle's largest component from one side so it is not joined with itself.
    other_prefixes = prefixes.filter("root != heaviest.root").selectExpr(
        "shingle",
        "doc_id AS other",
        *(f"{c} AS other_{c}" for c in ("root", "size", "remains")),
    )
    return (
        salted_join(prefixes, other_prefixes, "shingle", "doc_id")
        .filter("root != other_root")
        .filter(can_meet_threshold("least(remains, other_remains)", "other_size"))
        .select("doc_id", "other", "root", "other_root")
        .distinct()
    )
