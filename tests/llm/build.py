"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.build import make_df

COMMON_WORDS = "the of and to a in is that it for was on with as be".split()
SYLLABLES = "ka ri mo ten sul ve na bri do fen lu pa gor mi ze".split()

# Edge cases for splitting text into words, lines and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    " \t leading and trailing \x0b\x0c\r\n",
    "no break wide\u0085next\x1cunit\x00nul",
    "ÄÖÜ İstanbul ǅ straße ﬁne é",
    "😀 emoji 𐍈 beyond the basic plane 😀😀",
    "日本語のテキスト、句読点。",
    "<s> </s> <unk> <0x41> <|endoftext|>",
    "▁marks▁▁inside � ﻿",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score kept count root other row old redacted ids sketch leaks found findings measures "
    "language word total content payload refers_to label key _salt"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of pseudo-words mixed with about 30% common words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 18))
        sentence = " ".join(
            (
                rng.choice(COMMON_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(length)
        )
        sentences.append(f"{sentence.capitalize()}.")
        num_words -= length
    return " ".join(sentences)


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Replace, insert or delete words at random positions."""
    rng, words = random.Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"edit{rng.randrange(10**6)}"
        words[position : position + 1] = rng.choice(
            [[new_word], [new_word, words[position]], []]
        )
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create documents with conflicting columns from (id, text) pairs or texts numbered from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string, lang string", pairs)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect rows, sorted by the first column with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))
