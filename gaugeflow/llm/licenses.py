"""Detect short license notices with fuzzy matching.

A notice that allows k edits is split into k + 1 seeds. Each edit affects at most one seed, so every
match contains at least one seed verbatim. An Aho-Corasick automaton finds the seeds of all notices
in a single pass, and the expensive fuzzy regex runs only on a small window around each hit.

Texts and notices are normalized to lowercase words joined by single spaces, so line breaks,
punctuation and comment markers do not count as edits.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    length,
    lit,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from gaugeflow.llm.texts import map_texts, to_strings

# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
NORMALIZATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "notice": pa.string(),
        "edits": pa.int32(),
        "first_word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)})


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that identifies a license, and the maximum character edit distance for a match."""

    phrase: str
    label: str
    max_edits: int = 0


# Standard names of the most common licenses. The shortest must match exactly because they are too
# similar to ordinary words.
LICENSE_NAMES = (
    LicenseNotice("gnu general public license", "gpl", 3),
    LicenseNotice("apache license", "apache", 1),
    LicenseNotice("cc by", "cc-by"),
    LicenseNotice("mit license", "mit"),
)

# License names plus phrases from standard license headers.
NOTICES = (
    *LICENSE_NAMES,
    LicenseNotice("gnu lesser general public license", "lgpl", 3),
    LicenseNotice("gnu affero general public license", "agpl", 3),
    LicenseNotice("gnu free documentation license", "gfdl", 3),
    LicenseNotice("mit licence", "mit"),
    LicenseNotice("under the mit license", "mit", 1),
    LicenseNotice("permission is hereby granted free of charge", "mit", 4),
    LicenseNotice("redistribution and use in source and binary forms", "bsd", 5),
    LicenseNotice("mozilla public license", "mpl", 2),
    LicenseNotice("eclipse public license", "epl", 2),
    LicenseNotice("creative commons attribution", "cc-by", 3),
    LicenseNotice("cc by nc", "cc-by-nc"),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("attribution noncommercial", "cc-by-nc", 2),
    LicenseNotice("attribution sharealike", "cc-by-sa", 2),
    LicenseNotice("released into the public domain", "public-domain", 3),
    LicenseNotice("all rights reserved", "all-rights-reserved", 2),
)


def scan_licenses(
    documents: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Return `doc_id`, `n_words`, license `matches`, sorted `labels` and a `score` per document.

    Matches cover whole words. Each holds the `notice`, its `label`, the number of `edits`, the
    zero-based `first_word`, and `start` and `end` (exclusive) as code point offsets into the text.
    The score is the best match's `1 - edits / notice length`, or 0 if nothing matches, as with null
    and empty texts. Rows are scanned independently without a shuffle, giving one result per input
    row, including duplicates and texts of any length. Only `doc_id` and `text` are read.
    """
    for notice in notices:
        if not 0 <= notice.max_edits < len(b" ".join(_split_words(notice.phrase))):
            raise ValueError(f"{notice} must have more characters than edits")
    scan_result = map_texts(
        "text", lambda: _LicenseScanner(notices), from_arrow_type(SCAN_RESULT_TYPE)
    )
    similarities = transform(
        "matches", lambda match: 1 - match.edits / length(match.notice)
    )
    return (
        documents.select("doc_id", scan_result.alias("findings"))
        .select("doc_id", "findings.*")
        .withColumn("labels", array_sort(array_distinct("matches.label")))
        .withColumn("score", coalesce(array_max(similarities), lit(0.0)))
    )


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(NORMALIZATION_TABLE).split()


class _LicenseScanner:
    def __init__(self, notices: Sequence[LicenseNotice]):
        self._notices, self._patterns = notices, []
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(notices):
            phrase, max_edits = (
                b" ".join(_split_words(notice.phrase)).decode(),
                notice.max_edits,
            )
            fuzzy_pattern = f" (?:{regex.escape(phrase)}){{e<={max_edits}}} "
            self._patterns.append(regex.compile(fuzzy_pattern, regex.BESTMATCH))
            boundaries = [
                len(phrase) * part // (max_edits + 1) for part in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                # Maximum extent of a space-padded match before and after the end of the seed.
                extent = (
                    notice_idx,
                    end + max_edits + 1,
                    len(phrase) - end + max_edits + 1,
                )
                seed = phrase[start:end]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), extent])
        self._seeds.make_automaton()

    def __call__(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._scan(text) for text in to_strings(texts)], SCAN_RESULT_TYPE
        )

    def _scan(self, text: str) -> tuple[int, list[tuple]]:
        words = _split_words(text)
        normalized = f" {b' '.join(words).decode()} "
        mentions = sorted(self._mentions(normalized)) if self._notices else []
        spans = (
            [word.span() for word in WORD_PATTERN.finditer(text)] if mentions else []
        )
        matches, first_word, prev_start = [], 0, 0
        for start, end, edits, notice_idx in mentions:
            first_word = first_word + normalized.count(" ", prev_start, start)
            prev_start = start
            last_word = first_word + normalized.count(" ", start, end) - 2
            notice = self._notices[notice_idx]
            matches.append(
                (
                    notice.label,
                    notice.phrase,
                    edits,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return len(words), matches

    def _mentions(self, normalized: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield (start, end, edits, notice index) for each match.

        If matches of the same notice overlap, keep the one with the fewest edits.
        """
        windows = {
            (notice_idx, max(seed_end + 1 - before, 0), seed_end + 1 + after)
            for seed_end, extents in self._seeds.iter(normalized)
            for notice_idx, before, after in extents
        }
        verified = {
            (notice_idx, *match.span(), sum(match.fuzzy_counts))
            for notice_idx, start, end in windows
            if (match := self._patterns[notice_idx].search(normalized, start, end))
        }
        best = None
        for notice_idx, start, end, edits in sorted(verified):
            overlaps = (
                best is not None and best[3] == notice_idx and start < best[1] - 1
            )
            if best and not overlaps:
                yield best
            if not overlaps or edits < best[2]:
                best = (start, end, edits, notice_idx)
        if best:
            yield best
