"""Tests for benchmark leak detection, checked against a brute-force passage search."""

import random

import pytest

from gaugeflow.llm.decontamination import (
    LeakSearchConfig,
    find_closest_passage,
    drop_contaminated,
    find_leaks,
)
from tests.build import make_df, collect_tuples
from tests.llm.build import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    generate_text,
)
from tests.llm.plain import edit_distance

ITEMS = [
    generate_text(seed, num_words)
    for seed, num_words in enumerate([5, 8, 14, 20, 20, 27, 40, 60])
]


def make_benchmark_df(spark, rows=tuple(enumerate(ITEMS))):
    return make_df(spark, "item_id long, text string", rows)


def min_edit_distance(item: str, text: str) -> int:
    """Return the minimum word edit distance to any passage, using semi-global alignment."""
    item, text = (value.lower().replace(".", "").split() for value in (item, text))
    row = [0] * (len(text) + 1)
    for i, left in enumerate(item, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(text):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return min(row)


def test_bit_parallel_distance_matches_dynamic_programming():
    rng = random.Random(0)
    for _ in range(200):
        item, text = (rng.choices(range(3), k=rng.randint(1, 10)) for _ in range(2))
        edits, end, length = min(
            (edit_distance(item, text[start:end]), end, end - start)
            for end in range(len(text) + 1)
            for start in range(end + 1)
        )
        assert find_closest_passage(item, text) == (edits, end - length, length)


def test_meets_recall_target_without_false_positives(spark):
    max_edits = [len(item.split()) * 15 // 100 for item in ITEMS]
    cases = [
        (n, max_edits[n] + (seed % 5 == 0))
        for n in range(len(ITEMS))
        for seed in range(40)
    ]
    texts = [
        f"{generate_text(100 + seed, seed % 20)} {apply_random_edits(ITEMS[n], edits, seed)} {generate_text(999, seed % 7)}"
        for seed, (n, edits) in enumerate(cases)
    ]
    results = collect_sorted_by_id(
        find_leaks(documents(spark, texts), make_benchmark_df(spark))
    )
    hits = []
    for (n, _), text, row in zip(cases, texts, results):
        min_edits = min_edit_distance(ITEMS[n], text)
        assert all(
            leak.item_id == n and min_edits <= leak.edits <= max_edits[n]
            for leak in row.leaks
        )
        hits += [row.contaminated] * (min_edits <= max_edits[n])
    assert len(hits) > 250 and sum(hits) >= 0.95 * len(hits)


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_finds_exact_matches_at_any_position(spark, block_bytes):
    item_words = ITEMS[6].split()
    texts = [
        " ".join(ITEMS),
        f"{generate_text(50, 1000)} " * 350
        + f"“{ITEMS[2].upper().replace(' ', ',\n')}”",
        " ".join(item_words[:20]),
        " ".join(item_words[20:]),
        *EDGE_CASE_TEXTS,
    ]
    benchmark_df = make_benchmark_df(
        spark, [*enumerate(ITEMS), (2, ITEMS[2]), (9, None), (10, "the"), (None, "")]
    )
    config = LeakSearchConfig(block_bytes=block_bytes)
    all_items_row, long_row, *clean_rows = collect_sorted_by_id(
        find_leaks(documents(spark, texts).coalesce(1), benchmark_df, config)
    )
    assert [(leak.item_id, leak.edits) for leak in all_items_row.leaks] == [
        (n, 0) for n in range(8)
    ]
    assert long_row.leaks == [(2, 0, 350_000, 14)]
    assert not any(row.contaminated for row in clean_rows)


def test_drop_contaminated_preserves_clean_rows_and_all_columns(spark):
    docs_df = documents(
        spark, [(1, ITEMS[3]), (1, ITEMS[3]), (2, None), (2, None), (None, "x")]
    )
    assert collect_tuples(
        drop_contaminated(docs_df, make_benchmark_df(spark))
    ) == collect_tuples(docs_df.filter("NOT doc_id <=> 1"))
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 5


def test_block_size_does_not_affect_results_for_null_and_duplicate_ids(spark):
    rows = [(1, " ".join(ITEMS))] * 2 + [
        (1, "clean"),
        (None, " ".join(ITEMS[2:])),
        (None, None),
    ]
    docs_df = documents(spark, rows).coalesce(2)
    small_block_config = LeakSearchConfig(block_bytes=500)
    single_block_rows, multi_block_rows = (
        find_leaks(docs_df, make_benchmark_df(spark), config).collect()
        for config in (LeakSearchConfig(), small_block_config)
    )
    assert sorted(multi_block_rows, key=str) == sorted(single_block_rows, key=str)
    assert sorted(len(row.leaks) for row in multi_block_rows) == [0, 0, 6, 8, 8]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark), small_block_config)
    assert clean_df.columns == docs_df.columns
    assert set(collect_tuples(clean_df, "doc_id", "text")) == {
        (1, "clean"),
        (None, None),
    }


def test_finds_full_edited_and_partial_copies_of_long_items(spark):
    long_item = generate_text(70, 20_050)
    repetitive_item = "la " * 5000
    words = long_item.split()
    texts = [
        f"{generate_text(71, 30)} {long_item}",
        apply_random_edits(long_item, 2500, seed=1),
        " ".join(words[-100:]),
        " ".join(words[9000:9200]),
        repetitive_item,
        " ".join(words[:40]),
        generate_text(72, 3000),
    ]
    benchmark_df = make_benchmark_df(spark, [(1, long_item), (2, repetitive_item)])
    results = collect_sorted_by_id(
        find_leaks(documents(spark, texts).coalesce(1), benchmark_df)
    )
    assert [[leak.item_id for leak in row.leaks] for row in results] == [[1]] * 4 + [
        [2],
        [],
        [],
    ]
    assert results[0].leaks[0][1:3] == (0, 30)


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    # Synthetic questions and an edited copy.
    items = [
        "如果河水每小时上涨三厘米，那么五小时以后水位是多少？",
        "川の水位を毎日はかるために使うセンサー",
        "ระดับน้ำในแม่น้ำวันนี้สูงกี่เมตร",
        "水的沸点是多少",
    ]
    texts = [f"请看「{item}abc以上" for item in items]
    texts += [
        items[0].replace("三", "四").replace("，", ", "),
        "今天河水很清，我们去散步。",
    ]
    results = collect_sorted_by_id(
        find_leaks(
            documents(spark, texts), make_benchmark_df(spark, list(enumerate(items)))
        )
    )
    expected = [[(n, 0, 2)] for n in range(4)] + [[(0, 1, 0)], []]
    assert [[leak[:3] for leak in row.leaks] for row in results] == expected


def test_long_items_with_few_words_require_exact_match(spark):
    # Synthetic items and an edited copy.
    items = [
        "Hochwasserschutzanlage",
        "oxidative phosphorylation",
        "name four tidal estuaries",
    ]
    texts = [
        items[0],
        *(f"So: {item.upper()}!" for item in items),
        "name two tidal estuaries",
    ]
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, list(enumerate(items)))
    results = collect_sorted_by_id(
        find_leaks(docs_df, benchmark_df, LeakSearchConfig(edit_percent=30))
    )
    expected = [[(0, 0, 0, 1)], [(0, 0, 1, 1)], [(1, 0, 1, 2)], [(2, 0, 1, 4)], []]
    assert [row.leaks for row in results] == expected
    assert collect_tuples(drop_contaminated(docs_df, benchmark_df), "doc_id") == [(4,)]


def test_short_items_are_logged_and_skipped_by_default(spark, caplog):
    docs_df = documents(spark, ["Well, thank you.", "どうもありがとう"])
    benchmark_df = make_benchmark_df(
        spark, [(0, "thank you"), (1, "ありがとう"), (2, ITEMS[2]), (3, None)]
    )
    assert drop_contaminated(docs_df, benchmark_df).count() == 2
    assert "2 of 4 benchmark items are too short" in caplog.text
    assert (
        drop_contaminated(docs_df, benchmark_df, LeakSearchConfig(min_chars=0)).count()
        == 0
    )
