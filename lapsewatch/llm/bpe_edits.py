"""Incrementally edit text stored as token ids, without re-encoding the whole text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8

from lapsewatch.llm.arrays import sizes_to_offsets
from lapsewatch.llm.bpe import BytePairCodec, find_piece_starts
from lapsewatch.llm.words import byte_lengths, iter_slices

_END_OF_TEXT = 2**31 - 1


def append_text(codec: BytePairCodec, ids: Column, suffix: Column) -> Column:
    """Append `suffix` to an encoded text using `replace_text`."""
    return replace_text(codec, ids, lit(_END_OF_TEXT), lit(_END_OF_TEXT), suffix)


def replace_text(
    codec: BytePairCodec, ids: Column, start: Column, stop: Column, replacement: Column
) -> Column:
    """Replace the zero-based character range [`start`, `stop`) of an encoded text and return the new token ids.

    The result matches a full re-encode, but only the words around the edit are encoded. Positions are clamped to the
    text bounds. Returns null if any argument is null or the ids do not decode to valid UTF-8.
    """

    @arrow_udf("array<int>")
    def edit_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for id_lists, *edits in batches:
            for row_slice in iter_slices(
                4 * id_lists.value_lengths().fill_null(0).to_numpy()
            ):
                decoded = codec.decode_slice(id_lists[row_slice]).to_pylist()
                arguments = zip(
                    id_lists[row_slice],
                    decoded,
                    *(column[row_slice].to_pylist() for column in edits)
                )
                yield pa.array(
                    [_apply_edit(codec, *row) for row in arguments],
                    pa.list_(pa.int32()),
                )

    return edit_udf(
        ids.cast("array<int>"),
        start.cast("long"),
        stop.cast("long"),
        make_valid_utf8(replacement),
    )


def _apply_edit(
    codec: BytePairCodec,
    ids: pa.ListScalar,
    data: bytes | None,
    start: int | None,
    stop: int | None,
    replacement: str | None,
) -> np.ndarray | None:
    if None in (data, start, stop, replacement):
        return None
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    start, stop = (
        len(text[: max(start, position, 0)].encode()) for position in (start, stop)
    )
    # A space remains a piece boundary if the edit changes neither the space nor the following byte.
    bounds = find_piece_starts(np.frombuffer(data, np.uint8))
    left = bounds[bounds + 1 < start].max(initial=0)
    right = bounds[bounds >= stop].min(initial=len(data))
    reencoded_ids = codec.encode_slice(
        pa.array([data[left:start] + replacement.encode() + data[stop:right]])
    ).values
    token_start, token_stop = np.searchsorted(
        sizes_to_offsets(byte_lengths(codec.tokens(ids.values))), [left, right]
    )
    return np.concatenate(
        [ids.values[:token_start], reencoded_ids, ids.values[token_stop:]]
    )
