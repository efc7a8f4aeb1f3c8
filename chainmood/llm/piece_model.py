"""Parse the vocabulary and settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
TEXT, SCORE, KIND = 1, 2, 3
ALGORITHM = 3
SPLIT_BY_WHITESPACE = 22
WHITESPACE_AS_SUFFIX = 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_WHITESPACE = 4
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2
UNKNOWN_SURFACE = " ⁇ "
FIXED_WIRE_SIZES = {1: 8, 5: 4}


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while data[offset] & 0x80:
        value = value | (data[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | data[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            if (size := FIXED_WIRE_SIZES.get(tag & 7)) is None:
                size, offset = _read_varint(message, offset)
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """Tokenizer settings and pieces indexed by id, with `SPACE_MARK` replaced by a space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    algorithm: int
    dummy_prefix: bool

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a model from a local file. Executors receive it serialized with their tasks."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, data: bytes) -> "PieceModel":
        """Parse a lossless BPE or unigram model. Reject other models to avoid incorrect ids."""
        fields = list(_fields(data))
        entries = [dict(_fields(value)) for number, value in fields if number == PIECES]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (TRAINER, NORMALIZER)
        )
        model = cls(
            tuple(entry[TEXT].decode().replace(SPACE_MARK, " ") for entry in entries),
            tuple(
                struct.unpack("<f", entry.get(SCORE, bytes(4)))[0] for entry in entries
            ),
            tuple(entry.get(KIND, NORMAL) for entry in entries),
            trainer.get(ALGORITHM, UNIGRAM),
            bool(normalizer.get(DUMMY_PREFIX, True)),
        )
        vocab = model.text_pieces()
        requirements = {
            "the BPE or unigram algorithm": model.algorithm in (BPE, UNIGRAM),
            "byte fallback": model.kinds.count(BYTE) == 256,
            "no user-defined pieces": set(model.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "a piece for each character of its pieces": set("".join(vocab))
            <= vocab.keys(),
            "no character normalization": not normalizer.get(CHARACTER_MAP),
            "whitespace kept as it is": not normalizer.get(SQUEEZE_WHITESPACE, True),
            "pieces within words": trainer.get(SPLIT_BY_WHITESPACE, True),
            "spaces before words": not trainer.get(WHITESPACE_AS_SUFFIX),
        }
        if missing := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The SentencePiece model must have {', '.join(missing)}")
        return model

    def text_pieces(self) -> dict[str, int]:
        """Map each piece that can match text to its id, excluding special tokens such as `<s>`."""
        return {
            piece: n for n, piece in enumerate(self.pieces) if self.kinds[n] == NORMAL
        }

    def byte_ids(self) -> list[int]:
        """Return the byte-fallback ids for byte values 0 to 255."""
        ids = {piece: n for n, piece in enumerate(self.pieces) if self.kinds[n] == BYTE}
        return [ids[f"<0x{byte:02X}>"] for byte in range(256)]

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id."""
        special = {UNKNOWN: UNKNOWN_SURFACE, CONTROL: ""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == BYTE
                else special.get(kind, piece).encode()
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]
