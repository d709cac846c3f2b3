"""Encode and decode text with a byte-level BPE vocabulary. See `bpe_prefixes` for the encoding algorithm."""

import base64
import os
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from lapsewatch.llm.arrays import sizes_to_offsets
from lapsewatch.llm.bpe_prefixes import MAX_SHARED_LENGTH, BoundedCache, Vocabulary
from lapsewatch.llm.words import byte_lengths, map_texts, iter_slices

# The public GPT-2 pre-tokenization pattern. It splits text into pieces that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken does not classify them as letters or numbers, and token ids
# must not depend on the installed version of the regex module.
_NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINTS_RE = regex.compile(
    regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), f"[{_NEWER_CODE_POINTS}]"
    )
)
_SPLIT_RE = regex.compile(SPLIT_PATTERN)

# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\x0b\x0c\r \xc2\xe1\xe2\xe3")


def read_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping from a `.tiktoken` file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(bytes.strip, lines))
        }


class BytePairCodec:
    """Column functions that convert between text and token ids, with no shuffle or effect on rows or other columns."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._vocabulary = Vocabulary(ranks)
        self._tokens = pa.array(
            map(self._vocabulary.tokens.get, range(max(ranks.values()) + 1)),
            pa.binary(),
        )
        self._short_chunks = BoundedCache(self._packed_ids)

    def encode(self, text: Column) -> Column:
        """Encode text to token ids, one `SPLIT_PATTERN` match at a time. Null or empty text gives an empty array.

        There are no special tokens. A piece found in the vocabulary maps directly to its id, as in tiktoken.
        """
        return map_texts(self.encode_slice, make_valid_utf8(text), "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to binary. Returns null if it is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for row_slice in iter_slices(
                    4 * id_lists.value_lengths().fill_null(0).to_numpy()
                ):
                    yield self.decode_slice(id_lists[row_slice])

        return decode_udf(ids.cast("array<int>"))

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the token `ids` and their `decoded` bytes, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_slice(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_slice(ids)], ["ids", "decoded"]
            )

        return map_texts(
            encode_and_decode, make_valid_utf8(text), "ids array<int>, decoded binary"
        )

    def tokens(self, ids: pa.Array) -> pa.BinaryArray:
        """Return the bytes of each token id, or null if it is unknown. Runs on executors."""
        return self._tokens.take(
            pc.if_else(pc.less(ids.view(pa.uint32()), len(self._tokens)), ids, None)
        )

    def decode_slice(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode a slice of token id lists, as described in `decode`. Runs on executors."""
        token_bytes = self.tokens(id_lists.flatten())
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    def encode_slice(self, texts: pa.Array) -> pa.Array:
        """Encode a slice of non-null texts, encoding each distinct chunk only once. Runs on executors."""
        chunks, text_offsets = _split_into_chunks(texts)
        dict_array = chunks.dictionary_encode()
        cache = self._short_chunks
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            cache[chunk] if len(chunk) <= MAX_SHARED_LENGTH else self._packed_ids(chunk)
            for chunk in distinct
        ]
        packed = pa.array(packed, pa.binary()).take(dict_array.indices)
        offsets = (sizes_to_offsets(byte_lengths(packed))[text_offsets] // 4).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(packed.buffers()[2], np.int32, offsets[-1])
        )

    def _packed_ids(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        ids = array("i")
        ranks = self._vocabulary.ranks
        if text.isascii() or not _NEWER_CODE_POINTS_RE.search(text):
            pieces = _SPLIT_RE.findall(text)
        else:
            pieces = [
                text[slice(*match.span())]
                for match in _SPLIT_RE.finditer(_NEWER_CODE_POINTS_RE.sub("?", text))
            ]
        for piece in map(str.encode, pieces):
            ids.extend(
                [ranks[piece]] if piece in ranks else self._vocabulary.encode(piece)
            )
        return ids.tobytes()


def find_piece_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces not followed by whitespace. Each starts a piece regardless of context."""
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    return space_offsets[~np.isin(data[space_offsets + 1], _WHITESPACE_LEAD_BYTES)]


def _split_into_chunks(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts at `find_piece_starts`. Return the chunks and each text's chunk offset, ending with the total."""
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    text_offsets = sizes_to_offsets(byte_lengths(texts))
    is_boundary[find_piece_starts(data)] = True
    is_boundary[text_offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    )
    return chunks, np.searchsorted(bounds, text_offsets)
