"""Splitting a batch of texts into words, and hashing words and their character n-grams."""

import string
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chainmood.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)

WHITESPACE = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")
NON_ASCII_BYTES = bytes(range(128, 256))
NGRAMS_PER_BLOCK = 2**21


def _build_byte_lookup(members: Collection[int]) -> bytes:
    return bytes(byte in members for byte in range(256))


NOT_WHITESPACE = _build_byte_lookup(set(range(256)) - set(WHITESPACE))
LETTERS = _build_byte_lookup(string.ascii_letters.encode() + NON_ASCII_BYTES)
LETTERS_AND_DIGITS = _build_byte_lookup(
    (string.ascii_letters + string.digits).encode() + NON_ASCII_BYTES
)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class Words:
    """The words of a batch of texts, stored as byte ranges in a single buffer.

    By default texts are split on ASCII whitespace, without normalization. The words of text `i`
    are indexed from `offsets[i]` to `offsets[i + 1]`; a null text has no words.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NOT_WHITESPACE):
        self.texts = encode_utf8(texts)
        self._buffer = b" ".join([b"", *self.texts, b" " * 8])
        self._inside = np.frombuffer(self._buffer.translate(word_bytes), bool)
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[0::2]
        self._ends = boundaries[1::2]
        text_starts = sizes_to_offsets([len(text) + 1 for text in self.texts])
        self.offsets = np.searchsorted(self._starts, text_starts)

    @classmethod
    def folded(cls, texts: pa.Array, digits: bool = True) -> "Words":
        """Split into lower-cased runs of letters and, optionally, digits, dropping punctuation."""
        separators = r"[^\x00-\x7f\pL\pM\pN]" if digits else r"[^\x00-\x7f\pL\pM]"
        normalized = pc.replace_substring_regex(pc.utf8_lower(texts), separators, " ")
        return cls(normalized, LETTERS_AND_DIGITS if digits else LETTERS)

    def passage(self, start: int, num_words: int) -> bytes:
        """Return the original text spanning `num_words` words from word index `start`."""
        return self._buffer[self._starts[start] : self._ends[start + num_words - 1]]

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each whole word, grouped by text. Reads eight bytes at a time."""
        lengths = self._ends - self._starts
        hashes = self._eight_bytes(self._starts, lengths)
        hashes += lengths.view(np.uint64) * np.uint64(GOLDEN_GAMMA)
        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, block_counts)
        offsets = 8 * concat_ranges(1, block_counts)
        blocks = self._eight_bytes(
            self._starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(hashes, word_idx, mix64(blocks + mix64(offsets.view(np.uint64))))
        return Ragged(mix64(hashes), self.offsets)

    def hashes_and_stems(self, stem_bytes: int) -> Ragged:
        """Like `hashes`, but insert a stem hash before each word of at least `stem_bytes` bytes.

        The stem is the word's first `stem_bytes` bytes, up to 8.
        """
        stemmed = np.flatnonzero(self._ends - self._starts >= stem_bytes)
        stems = mix64(self._eight_bytes(self._starts[stemmed], stem_bytes))
        offsets = self.offsets + np.searchsorted(stemmed, self.offsets)
        return Ragged(np.insert(self.hashes().values, stemmed, stems), offsets)

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        strided_view = np.ndarray(len(self._buffer) - 7, "<u8", self._buffer, strides=1)
        return strided_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def character_ngrams(self, orders: Collection[int]) -> Iterator[Ragged]:
        """For each order, yield per-text hashes of the character n-grams of space-padded words.

        To bound memory, very long input is processed in blocks, yielding every order per block.
        """
        spaced = np.where(
            self._inside, np.frombuffer(self._buffer, np.uint8), np.uint8(SPACE)
        )
        single_spaced = (
            b" " + spaced[1:][self._inside[1:] | self._inside[:-1]].tobytes()
        )
        codepoints = np.frombuffer(
            single_spaced.decode().encode("utf-32-le"), np.uint32
        )
        in_word = codepoints != SPACE
        text_starts = np.flatnonzero(~in_word)[self.offsets]
        for offset in range(0, len(codepoints), NGRAMS_PER_BLOCK):
            starts = np.arange(
                offset, min(offset + NGRAMS_PER_BLOCK, len(codepoints) - 1)
            )
            hashes = codepoints.take(starts) + np.uint64(GOLDEN_GAMMA)
            for order in range(1, max(orders) + 1):
                if order > 2:
                    extendable = np.flatnonzero(in_word[order - 2 :].take(starts))
                    starts = starts.take(extendable)
                    hashes = hashes.take(extendable)
                if order > 1:
                    hashes *= np.uint64(GOLDEN_GAMMA)
                    hashes += codepoints[order - 1 :].take(starts)
                if order in orders:
                    yield Ragged(mix64(hashes), np.searchsorted(starts, text_starts))
