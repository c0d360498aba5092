"""Parse the vocabulary and text normalisation rules of a SentencePiece model file."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum

import numpy as np


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece file format."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


_UNIGRAM, _BPE = 1, 2
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}".encode()


@dataclass(frozen=True)
class Normaliser:
    """A transducer that applies longest-match rewrite rules and then normalises spaces.

    Rules are stored in a double-array trie: ``units`` holds its states, and terminal states point
    into the null-terminated ``replacements``. Both normalised text and pieces use plain spaces
    instead of the SentencePiece space marker.
    """

    units: np.ndarray
    replacements: bytes
    adds_space: bool
    trims_spaces: bool

    def __call__(self, text: bytes) -> bytes:
        if len(self.units):
            text = self._rewrite(text)
        if self.trims_spaces:
            text = re.sub(b" +", b" ", text).strip(b" ")
        text = (b" " + text if text and self.adds_space else text).replace(
            _SPACE_MARK, b" "
        )
        return text.rstrip(b" ") if self.trims_spaces else text

    def _rewrite(self, text: bytes) -> bytes:
        def get_child_base(nodes: np.ndarray) -> np.ndarray:
            units = self.units[nodes]
            return nodes ^ ((units >> 10) << ((units & 0x200) >> 6))

        data = np.frombuffer(text + b"\0", np.uint8)
        starts = np.arange(len(text))
        depth = 0
        longest_matches = {}
        nodes = get_child_base(np.zeros_like(starts))
        while len(starts):
            labels, depth = data[starts + depth], depth + 1
            matches = (self.units[nodes ^ labels] & 0x800000FF == labels) & (labels > 0)
            starts = starts[matches]
            children = (nodes ^ labels)[matches]
            nodes, is_final = get_child_base(children), self.units[children] & 0x100 > 0
            for start, unit in zip(
                starts[is_final].tolist(), self.units[nodes[is_final]].tolist()
            ):
                longest_matches[start] = (start + depth, unit & 0x7FFFFFFF)

        parts, pos = [], 0
        for start, (end, offset) in sorted(longest_matches.items()):
            if start >= pos:
                parts += [
                    text[pos:start],
                    self.replacements[offset : self.replacements.index(0, offset)],
                ]
                pos = end
        return b"".join([*parts, text[pos:]])


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model with each piece's decoded bytes, score and type, indexed by id."""

    surfaces: tuple[bytes, ...]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    normaliser: Normaliser

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a BPE or unigram model. Other types and user-defined pieces raise an error."""
        model = _parse_protobuf_fields(content)
        trainer_spec = _parse_protobuf_fields(b"".join(model[2]))
        norm_spec = _parse_protobuf_fields(b"".join(model[3]))
        pieces = [_parse_protobuf_fields(piece) for piece in model[1]]
        kinds = np.array(
            [_last_or_default(piece[3], PieceType.NORMAL) for piece in pieces]
        )
        model_type = _last_or_default(trainer_spec[3], _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or _last_or_default(
            trainer_spec[24], False
        ):
            raise ValueError(
                "Only BPE and unigram models with leading spaces are supported"
            )
        if np.isin(kinds, [PieceType.USER_DEFINED, PieceType.UNUSED]).any():
            raise ValueError("User-defined and unused pieces are not supported")

        def decode_piece(name: bytes, kind: int) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([int(name[1:-1], 16)])
            if kind == PieceType.UNKNOWN:
                return _last_or_default(
                    trainer_spec[44], " \N{DOUBLE QUESTION MARK} ".encode()
                )
            return name.replace(_SPACE_MARK, b" ") if kind == PieceType.NORMAL else b""

        charsmap = _last_or_default(norm_spec[2], b"")
        end_of_trie = 4 + int.from_bytes(charsmap[:4], "little")
        return cls(
            tuple(
                decode_piece(piece[1][-1], kind)
                for piece, kind in zip(pieces, kinds.tolist())
            ),
            np.array(
                [
                    struct.unpack("<f", _last_or_default(piece[2], bytes(4)))[0]
                    for piece in pieces
                ]
            ),
            kinds,
            model_type == _BPE,
            Normaliser(
                np.frombuffer(charsmap[4:end_of_trie], "<u4").astype(np.int64),
                charsmap[end_of_trie:],
                adds_space=bool(_last_or_default(norm_spec[3], True)),
                trims_spaces=bool(_last_or_default(norm_spec[4], True)),
            ),
        )


def _last_or_default(values: list, default):
    return values[-1] if values else default


def _parse_protobuf_fields(message: bytes) -> defaultdict[int, list]:
    """Parse a protobuf message into values by field number: ints for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number].append(read_varint())
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            fields[field_number].append(message[pos : pos + size])
            pos += size
    return fields
