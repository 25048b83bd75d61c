"""Tests for near-duplicate detection, checked against an all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from gaugeflow.llm.components import connected_components
from gaugeflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_duplicates,
    find_duplicate_groups,
)
from gaugeflow.llm.shingles import CirculantMinHash
from gaugeflow.llm.skew import salted_join, with_group_aggregates
from tests.build import make_df, collect_tuples
from tests.llm import plain
from tests.llm.build import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def test_minhash_signature_holds_minimum_for_each_circular_shift():
    minhash = CirculantMinHash(40, universe_bits=6)
    elements = np.array([3, 17, 40, 63], np.uint64)
    permuted = minhash.first[elements]
    expected = [np.roll(minhash.second, -shift)[permuted].min() for shift in range(40)]
    assert minhash(elements << 58).tolist() == expected


def test_minhash_estimates_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(1 << 64, size=1000, dtype=np.uint64)
    minhash = CirculantMinHash(2000)
    assert np.mean(minhash(hashes[:900]) == minhash(hashes[100:])) == pytest.approx(
        0.8, abs=0.03
    )


def test_connected_components_match_reference_for_path_and_star_graphs(spark):
    rng, path = random.Random(2), list(range(40))
    rng.shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 400)),
        (7, 7),
        (900, 900),
    ]
    roots = plain.smallest_in_component(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_tuples(
        connected_components(make_df(spark, "a long, b long", edges))
    )
    assert actual == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_duplicate_groups_match_all_pairs_reference(spark):
    base_text = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    numbers = list(map(str, range(400)))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", " one\n", "Ä", "ä", "a b a b", "b a b"),
        # Jaccard similarity of exactly 0.8, and just below it.
        *(" ".join(numbers[:n]) for n in (9, 11)),
        *(" ".join(numbers[100:n]) for n in (180, 201)),
        # Near-threshold variants without their base text, a transitive chain, and shared boilerplate.
        *(apply_random_edits(base_text, 2 + seed % 16, seed) for seed in range(150)),
        *(" ".join(numbers[n : n + 60]) for n in range(210, 340, 5)),
        *(
            f"{boilerplate} {generate_text(seed, 8 + seed % 20)}"
            for seed in range(200, 280)
        ),
        *[generate_text(3, 40)] * 200,
        *(generate_text(4, 60_000) + suffix for suffix in ("", " the end")),
    ]
    random.Random(0).shuffle(texts)
    actual = collect_tuples(
        find_duplicate_groups(
            documents(spark, texts), SimilarityConfig(shingle_words=2)
        )
    )
    assert actual == plain.duplicate_groups(dict(enumerate(texts)), 2)


def test_drop_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [(5, text_a), (3, f"{text_a} More."), (4, text_b), (4, text_b), (6, text_b)]
    rows += [(7, None), (8, "")]
    deduplicated_df = drop_duplicates(documents(spark, [*rows, (None, text_a)]))
    expected = [(None, text_a), rows[1], rows[2], (7, None), (8, "")]
    assert collect_tuples(deduplicated_df) == [
        (*row, None, *CONFLICTING_COLUMNS) for row in expected
    ]


def test_skewed_key_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(8000).withColumn("key", lit(0))
    lookup_df = spark.range(5).selectExpr("int(id) AS key", "7999 AS last")
    for joined_df in (
        with_group_aggregates(skewed_df, "key", "id", last=(F.max, "id")),
        salted_join(skewed_df, lookup_df, "key", "id"),
    ):
        partition_counts = collect_tuples(
            joined_df.groupBy("last", spark_partition_id()).count()
        )
        assert {last for last, _, _ in partition_counts} == {7999}
        assert max(size for _, _, size in partition_counts) < 8000 / 2
