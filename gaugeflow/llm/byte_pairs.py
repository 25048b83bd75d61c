"""Byte-level BPE encoding with the tokenizers library, caching token ids per distinct word."""

import json
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gaugeflow.llm.fragments import (
    PACKED_IDS_TYPE,
    TOKEN_ID_DTYPE,
    byte_pairs,
    encode_fragments,
)
from gaugeflow.llm.texts import (
    BatchCache,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
    to_strings,
)

CUT_BEFORE, CUT_BETWEEN = 1, 2
WORDS_PER_CALL = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = {0xC2, 0xE1, 0xE2, 0xE3}


class BytePairEncoder:
    """Encodes texts to the same ids the library gives for unsplit text, adding no special tokens.

    `tokenizer_json` is the content of a tokenizer's JSON file. Texts are pre-split only where the
    standard byte-level pattern always splits. Any other kind of tokenizer receives them unsplit.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._rules = (
            _build_split_rules(list(added_tokens.values()))
            if _supports_presplitting(config)
            else None
        )
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._token_bytes[token_id] = len(added_tokens.get(token_id, token))
        self._memo = BatchCache(self._packed_ids, PACKED_IDS_TYPE)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._rules is None:
            encodings = self._tokenizer.encode_batch_fast(
                to_strings(texts), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        data, offsets = to_bytes(texts)
        rules = self._rules.take(byte_pairs(data))
        # Ignore byte pairs that span the boundary between two texts.
        rules[offsets[(offsets > 0) & (offsets < len(data))] - 1] = 0
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[: len(rules)] = rules & CUT_BEFORE
        split_mask[1 : len(rules) + 1] |= rules >= CUT_BETWEEN
        return encode_fragments(data, offsets, split_mask, self._memo)

    def _packed_ids(self, fragments: pa.Array) -> pa.Array:
        ids = []
        for start in range(0, len(fragments), WORDS_PER_CALL):
            [encoding] = self._tokenizer.encode_batch_fast(
                [to_strings(fragments[start : start + WORDS_PER_CALL])],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        ids = np.array(ids, TOKEN_ID_DTYPE)
        # Tokens cover the input byte for byte, so their lengths locate the end of each fragment's ids.
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), to_bytes(fragments)[1]
        )
        return from_bytes(ids, id_offsets * TOKEN_ID_DTYPE.itemsize).view(
            PACKED_IDS_TYPE
        )


def _supports_presplitting(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    boundary_flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token[flag] for token in config["added_tokens"] for flag in boundary_flags
        )
    )


def _build_split_rules(added_tokens: list[bytes]) -> np.ndarray:
    """Build a lookup table of whether text always splits before or within each byte pair."""
    non_space_bytes = {
        *range(0x21, 0x7F),
        *range(0xC2, 0xF5),
    } - UNICODE_SPACE_LEAD_BYTES
    non_space_bytes = sorted(non_space_bytes - {token[0] for token in added_tokens})
    rules = np.zeros((256, 256), np.uint8)
    rules[ord(" "), non_space_bytes] = CUT_BEFORE
    rules[ord("\n"), non_space_bytes] = CUT_BEFORE | CUT_BETWEEN
    letters = list(string.ascii_letters.encode())
    punctuation = list(string.punctuation.encode())
    rules[np.ix_(letters, punctuation)] = CUT_BETWEEN
    for token in added_tokens:
        rules[list(token[:-1]), list(token[1:])] = 0
        rules[token[-1]] = 0
    return rules
