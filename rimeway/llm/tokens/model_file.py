"""Parser for SentencePiece model files."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _MARK_IS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADDS_PREFIX = 3
_TRIMS_BLANKS = 4
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id. In `pieces`, a space replaces the word boundary marker."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_prefix: bool
    trims_blanks: bool
    character_map: bytes

    @property
    def normal_ids(self) -> dict[str, int]:
        """A mapping from text to id for the normal pieces, which represent literal text."""
        return {
            self.pieces[i]: i for i in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    @property
    def byte_ids(self) -> np.ndarray:
        """The id of each byte's fallback piece."""
        ids = {self.pieces[i]: i for i in np.flatnonzero(self.kinds == BYTE)}
        return np.array([ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32)


def read_model(path: str | None = None) -> PieceModel:
    """Read the model at `path`, defaulting to `DEFAULT_MODEL` in the `$TOKENIZER_DIR` directory.

    Only the submitting process needs the file. Unigram and BPE models with byte fallback are
    supported, with or without a character map. Models with user-defined pieces or trailing word
    boundary markers raise `ValueError`.
    """
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    fields = list(_iter_fields(model_path.read_bytes()))
    entries = [
        dict(_iter_fields(value)) for number, value in fields if number == _PIECES
    ]
    trainer = _merge_message_fields(fields, _TRAINER)
    normaliser = _merge_message_fields(fields, _NORMALISER)
    kinds = np.array([entry.get(_KIND, NORMAL) for entry in entries])
    algorithm = trainer.get(_ALGORITHM, _UNIGRAM)

    unsupported = {
        "is neither a unigram nor a BPE model": algorithm not in (_UNIGRAM, _BPE),
        "has no byte fallback": np.count_nonzero(kinds == BYTE) != 256,
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
        "marks the ends of words": trainer.get(_MARK_IS_SUFFIX),
    }
    for reason, applies in unsupported.items():
        if applies:
            raise ValueError(f"{model_path} {reason}")
    return PieceModel(
        pieces=[
            entry[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ")
            for entry in entries
        ],
        scores=np.array(
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
        ),
        kinds=kinds,
        is_bpe=algorithm == _BPE,
        adds_prefix=bool(normaliser.get(_ADDS_PREFIX, True)),
        trims_blanks=bool(normaliser.get(_TRIMS_BLANKS, True)),
        character_map=normaliser.get(_CHARACTER_MAP, b""),
    )


def _merge_message_fields(
    fields: list[tuple[int, bytes]], field_number: int
) -> dict[int, int | bytes]:
    """Return the fields of a nested message, which may be split across several occurrences."""
    return dict(
        _iter_fields(
            b"".join(value for number, value in fields if number == field_number)
        )
    )


def _iter_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value |= (message[pos] & 0x7F) << shift
        pos, shift = pos + 1, shift + 7
    return value | message[pos] << shift, pos + 1
