"""Naive reference implementations used to verify the operators."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")

STRICT_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def edit_distance(source: Sequence, target: Sequence) -> int:
    """Compute the Levenshtein distance between two sequences."""
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def repetition_counts(text: str | None) -> tuple:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return validated matches of the strict PII patterns, by start offset and then pattern order."""
    spans = [
        (kind, *match.span())
        for kind, pattern in STRICT_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def shingle_set(text: str | None, size: int) -> set:
    """Return the distinct word shingles. A non-empty text under `size` words yields one shingle."""
    words = WORD.findall(ascii_lower(text))
    return {
        tuple(words[n : n + size])
        for n in range(max(len(words) - size + 1, bool(words)))
    }


def smallest_in_component(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def duplicate_groups(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    """Return (id, shingle count, component, keep flag) rows using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }

    def are_similar(left: set, right: set) -> bool:
        min_size, max_size = sorted((len(left), len(right)))
        return 5 * min_size >= 4 * max_size > 0 and 9 * len(left & right) >= 4 * (
            min_size + max_size
        )

    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if are_similar(shingles[a], shingles[b])
    ]
    roots = smallest_in_component(shingles, edges)
    return [(n, len(shingles[n]), roots[n], roots[n] == n) for n in sorted(shingles)]
