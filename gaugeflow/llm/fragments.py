"""Fragment-level tokenization. Most words in a corpus repeat, so each is encoded only once."""

import os

import numpy as np
import pyarrow as pa

from gaugeflow.llm.texts import BatchCache, from_bytes, to_bytes

TOKEN_ID_DTYPE = np.dtype("<i4")
PACKED_IDS_TYPE = pa.large_binary()


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256 x 256 table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def encode_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    boundary_mask: np.ndarray,
    token_cache: BatchCache,
) -> pa.ListArray:
    """Return the token ids of each text by concatenating the ids of its fragments.

    `boundary_mask` flags the byte offsets, including the end offset, that no token can span.
    `token_cache` maps each fragment to its token ids, packed as `TOKEN_ID_DTYPE` bytes.
    """
    boundary_mask[offsets] = True
    boundaries = np.flatnonzero(boundary_mask)
    fragments = from_bytes(data, boundaries).dictionary_encode()
    packed_ids, id_offsets = to_bytes(
        token_cache(fragments.dictionary).take(fragments.indices)
    )
    starts = id_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_ID_DTYPE.itemsize
    return pa.ListArray.from_arrays(
        pa.array(starts, pa.int32()), packed_ids.view(TOKEN_ID_DTYPE)
    )
