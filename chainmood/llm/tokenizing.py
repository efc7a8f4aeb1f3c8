"""SentencePiece encoding and decoding, as map-only passes over whole texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from chainmood.llm.arrays import Ragged, sizes_to_offsets
from chainmood.llm.batches import Columns, with_computed_columns
from chainmood.llm.piece_lattice import Segmenter
from chainmood.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from chainmood.llm.words import SPACE, encode_utf8

BATCH_BYTES = 8 * 2**20
WORDS_PER_LATTICE = 40_000


class Codec:
    """Encodes and decodes Arrow arrays. Its tables are built in the task that first needs them."""

    def __init__(self, model: PieceModel):
        self._model = model

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces(), pa.binary())

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All words, each with the spaces before it, and the number of each text's first word."""
        prefix = b" " * self._model.dummy_prefix
        mark = SPACE_MARK.encode()
        spaced = [
            text and prefix + text.replace(mark, b" ") for text in encode_utf8(texts)
        ]
        data = b"".join(spaced)
        text_starts = sizes_to_offsets([len(text) for text in spaced])
        spaces = np.frombuffer(data + b" ", np.uint8) == SPACE
        borders = spaces & ~np.roll(spaces, 1)
        borders[text_starts] = True
        word_starts = np.flatnonzero(borders)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_starts) - 1, buffers)
        return words.dictionary_encode(), np.searchsorted(word_starts, text_starts)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text. No piece spans words, so each distinct word is segmented once."""
        words, first_words = self._split(texts)
        pa.default_memory_pool().release_unused()
        parts = [
            self._segmenter.segment(
                words.dictionary[start : start + WORDS_PER_LATTICE].to_pylist()
            )
            for start in range(0, len(words.dictionary) + 1, WORDS_PER_LATTICE)
        ]
        ids = pa.concat_arrays([part.to_arrow() for part in parts]).take(words.indices)
        offsets = ids.offsets.take(first_words)
        return pa.ListArray.from_arrays(offsets, ids.values, mask=texts.is_null())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """The text of each list of ids."""
        kinds = np.array(self._model.kinds)
        unknown = self._model.kinds.index(UNKNOWN)
        given = token_ids.flatten().fill_null(unknown).to_numpy()
        offsets = sizes_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        ids = Ragged(
            np.where((given >= 0) & (given < len(kinds)), given, unknown), offsets
        )
        surfaces = pa.ListArray.from_arrays(offsets, self._surfaces.take(ids.values))
        texts = []
        for row, data in enumerate(pc.binary_join(surfaces, b"").to_pylist()):
            opening = next((kinds[n] for n in ids[row] if kinds[n] != CONTROL), None)
            if self._model.dummy_prefix and opening == NORMAL:
                data = data.removeprefix(b" ")
            texts.append(data.decode(errors="replace"))
        return pc.if_else(token_ids.is_valid(), pa.array(texts, pa.string()), None)


def encode(
    docs: DataFrame, model: PieceModel, verify: bool = False, keep_text: bool = True
) -> DataFrame:
    """Add `token_ids` and `n_tokens`, without begin or end tokens.

    An empty text has no tokens, and a null one null ids and count. Names such as `<s>` are plain
    text, and characters without a piece become byte ids. With `verify`, the same pass decodes the
    ids and adds `round_trip`, whether that restores the text. It fails only for texts that hold
    U+2581, which SentencePiece takes for a space.
    """
    codec = Codec(model)

    def run(texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        checks = [pc.equal(codec.decode(ids), texts).fill_null(True)] if verify else []
        return [ids, ids.value_lengths(), *checks]

    schema = "token_ids array<int>, n_tokens long" + ", round_trip boolean" * verify
    return with_computed_columns(
        docs, run, schema, limit=BATCH_BYTES, drop=() if keep_text else ["text"]
    )


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Add the `text` that each row's `token_ids` stand for, or null for a null list.

    Control ids give nothing, null and unknown ids give " ⁇ ", and stray bytes give U+FFFD.
    """
    codec = Codec(model)
    return with_computed_columns(
        rows, lambda ids: [codec.decode(ids)], "text string", ["token_ids"]
    )
