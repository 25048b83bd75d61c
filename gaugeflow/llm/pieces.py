"""SentencePiece encoding and decoding for BPE models, matching the reference library's output.

A piece sequence is the encoding of its text if and only if re-running BPE on the characters of each
adjacent pair reproduces that pair. The encoder therefore needs no priority queue of merges: it
takes the longest matching piece, tries shorter ones if that is incompatible with the previous
piece, and backtracks if none fits. Every prefix has a unique encoding, so failed positions are
recorded in a bitset and never retried, which keeps the running time linear.
"""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gaugeflow.llm.fragments import PACKED_IDS_TYPE, byte_pairs, encode_fragments
from gaugeflow.llm.texts import (
    BatchCache,
    slice_by_offsets,
    from_bytes,
    map_texts,
    cache_per_worker,
    to_bytes,
    to_strings,
)

SPACE_MARKER = "▁"
DECODE_SLICE_IDS = 1 << 20

# Covers behaviour that varies by model: case, whitespace, compatibility forms, unknown characters.
PROBE_TEXT = "  The ﬁrst\tRiver  rose by 1.25 m,\nüberraschenderweise \U00010348 "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with the space marker in each piece replaced by a plain space."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    end_id: int
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a BPE model with byte fallback, a dummy prefix and no other normalisation."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARKER, " ")
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
                surfaces.append(piece.encode())
        if len(byte_ids) < 256 or not set("".join(ids)) <= ids.keys():
            raise ValueError(
                f"{path} lacks byte fallback or a character of one of its pieces"
            )
        model = cls(
            ids, scores, [byte_ids[b] for b in range(256)], processor.eos_id(), surfaces
        )
        if Encoder(model)(pa.array([PROBE_TEXT]))[0].as_py() != processor.encode(
            PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a merge-type model with plain normalisation"
            )
        return model


def encode(text: Column | str, model: PieceModel, add_end: bool = True) -> Column:
    """Encode the full text as an array of token ids.

    Null or empty text yields only the EOS id, which is appended when `add_end` is set.
    """
    return map_texts(text, lambda: Encoder(model, add_end), "array<int>")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text.

    Null arrays, null ids and control ids produce no text. Each byte that is not part of a valid
    UTF-8 character decodes to U+FFFD. Out-of-vocabulary ids raise an error.
    """
    get_decoder = cache_per_worker(lambda: Decoder(model))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for rows in slice_by_offsets(
                lists.offsets.to_numpy().astype(np.int64), DECODE_SLICE_IDS
            ):
                yield get_decoder()(lists[rows])

    return decode_ids(ids)


def round_trip(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode text, returning a struct of `ids` and `decoded`.

    Unlike separate `encode` and `decode` calls, this needs only one Python worker.
    """

    def build_transform():
        encoder = Encoder(model, add_end=True)
        decoder = Decoder(model)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder(texts)
            return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

        return encode_and_decode

    return map_texts(text, build_transform, "ids array<int>, decoded string")


class Encoder:
    """Encodes batches of text as lists of token ids."""

    def __init__(self, model: PieceModel, add_end: bool = False):
        self._model, self._add_end = model, add_end
        self._matcher = ahocorasick.Automaton()
        for piece in model.ids:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._shorter = {
            piece: self._longest_proper_prefix(piece) for piece in model.ids
        }
        self._compatible = lru_cache(1 << 17)(self._survives_merging)
        self._memo = BatchCache(
            lambda fragments: pa.array(
                map(self._packed_ids, to_strings(fragments)), PACKED_IDS_TYPE
            ),
            PACKED_IDS_TYPE,
        )
        # Text can be split between bytes that are never adjacent within a piece. 0xFF is a safe
        # delimiter because it never occurs in UTF-8.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, model.ids)), np.uint8)
        self._separable.ravel()[byte_pairs(vocab_bytes)] = False

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.utf8_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_bytes(pc.replace_substring(prefixed, SPACE_MARKER, " "))
        split_mask = np.ones(len(data) + 1, bool)
        split_mask[1:-1] = self._separable.take(byte_pairs(data))
        lists = encode_fragments(data, offsets, split_mask, self._memo)
        if not self._add_end:
            return lists
        starts = lists.offsets.to_numpy()
        ids = np.insert(lists.values.to_numpy(), starts[1:], self._model.end_id)
        return pa.ListArray.from_arrays(
            starts + np.arange(len(starts), dtype=np.int32), ids
        )

    def _packed_ids(self, fragment: str) -> bytes:
        longest_matches: list[str | None] = [None] * (len(fragment) + 1)
        for last_index, piece in self._matcher.iter(fragment):
            # Matches are ordered by end index, so the last one written for a start is the longest.
            longest_matches[last_index + 1 - len(piece)] = piece
        ids, position = [], 0
        while position < len(fragment):
            if longest_matches[position] is None:
                ids += [
                    self._model.byte_ids[byte] for byte in fragment[position].encode()
                ]
                position += 1
            else:
                end = longest_matches.index(None, position)
                ids += map(
                    self._model.ids.__getitem__,
                    self._backtrack(longest_matches[position:end]),
                )
                position = end
        return struct.pack(f"<{len(ids)}i", *ids)

    def _backtrack(self, longest_matches: list[str]) -> list[str]:
        """Tokenize a run of in-vocabulary characters, given the longest match at each position."""
        is_compatible = self._compatible
        next_shorter = self._shorter
        size = len(longest_matches)
        failed_bits = bytearray(size // 8 + 1)
        pieces = [""]
        position = 0
        piece = longest_matches[0]
        while True:
            end = position + len(piece)
            if (
                is_compatible(pieces[-1], piece)
                and not failed_bits[end >> 3] >> (end & 7) & 1
            ):
                pieces.append(piece)
                if end == size:
                    return pieces[1:]
                position, piece = end, longest_matches[end]
                continue
            while not (piece := next_shorter[piece]):
                failed_bits[position >> 3] |= 1 << (position & 7)
                piece = pieces.pop()
                position -= len(piece)

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether running BPE on two pieces' characters reproduces those pieces.

        Merges are applied in descending score order, with ties going to the leftmost.
        """
        scores = self._model.scores
        parts = list(left + right)
        while merges := [
            (-scores[merged], index)
            for index in range(len(parts) - 1)
            if (merged := parts[index] + parts[index + 1]) in scores
        ]:
            _, index = min(merges)
            parts[index] += parts.pop(index + 1)
        return parts == ([left, right] if left else [right])

    def _longest_proper_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 0, -1))
        return next(
            (self._matcher.get(text) for text in prefixes if text in self._model.ids),
            "",
        )


class Decoder:
    """Decodes lists of token ids to text."""

    def __init__(self, model: PieceModel):
        initial_surfaces = list(model.surfaces)
        for piece, piece_id in model.ids.items():
            initial_surfaces[piece_id] = piece.removeprefix(" ").encode()
        # The second half of the table omits the dummy prefix and is used for a text's first piece.
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        self._visible = np.array([bool(surface) for surface in model.surfaces])
        self._end_id = model.end_id

    def __call__(self, lists: pa.ListArray) -> pa.Array:
        flat_ids = lists.flatten()
        ids = flat_ids.fill_null(self._end_id).to_numpy().astype(np.int64)
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._visible):
            raise ValueError(f"ids must be from 0 to {len(self._visible) - 1}")
        starts = np.append(0, lists.value_lengths().fill_null(0).to_numpy().cumsum())
        is_control = ~self._visible[ids] & flat_ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        visible_indices = np.append(np.flatnonzero(self._visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, starts[:-1])]
        ids[first_visible[first_visible < starts[1:]]] += len(self._visible)
        data, byte_offsets = to_bytes(self._surfaces.take(ids))
        data = self._parted(data, byte_offsets[:-1][is_control])
        raw = from_bytes(data, byte_offsets[starts]).view(pa.large_binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    @staticmethod
    def _parted(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Invalidate any continuation byte right after a control id, so no character spans one."""
        offsets = offsets[offsets < len(data)]
        continuation_offsets = offsets[data[offsets] & 0xC0 == 0x80]
        if len(continuation_offsets):
            data = data.copy()
            data[continuation_offsets] = 0xFF
        return data
