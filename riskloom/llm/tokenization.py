"""SentencePiece encoding and decoding as column functions (narrow transformations, no shuffle)."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from riskloom.llm.arrays import (
    binary_array,
    bounded_slices,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    text_udf,
)
from riskloom.llm.frames import with_struct_fields
from riskloom.llm.piece_model import PieceType, PieceModel
from riskloom.llm.transducer import Transducer

# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
_SLICE_BYTES = 4 << 20
_LATTICE_BYTES = 1 << 18


class PieceTokenizer:
    """A SentencePiece tokenizer, compiled once and serialised with the tasks that use it."""

    def __init__(self, model_bytes: bytes):
        self._model = PieceModel.parse(model_bytes)
        self._transducer = Transducer(self._model)

    @classmethod
    def load(cls, path: str | Path) -> PieceTokenizer:
        """Load a tokenizer from a ``.model`` file, which only needs to exist on the driver."""
        return cls(Path(path).read_bytes())

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as SentencePiece token ids, without BOS or EOS tokens.

        Null and empty texts produce no ids. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        encode = partial(_encode, self._model, self._transducer)
        return text_udf(encode, "array<int>", _SLICE_BYTES)(make_valid_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to the normalised text, replacing each U+2581 with a space.

        A null array decodes to null. Control pieces are skipped, and null or out-of-vocabulary ids
        are treated as the unknown piece. Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        model = self._model

        def decode(id_lists: pa.Array) -> pa.Array:
            return _decode(model, id_lists)

        return arrow_udf(decode, "string")(ids)

    def tokenize(self, documents: DataFrame) -> DataFrame:
        """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
        tokenize_udf = text_udf(
            partial(_encode_and_verify, self._model, self._transducer),
            "token_ids array<int>, n_tokens long, round_trip boolean",
            _SLICE_BYTES,
        )
        return with_struct_fields(documents, tokenize_udf(make_valid_utf8("text")))


def _encode_and_verify(
    model: PieceModel, transducer: Transducer, texts: pa.Array
) -> pa.Array:
    ids = _encode(model, transducer, texts)
    round_trip = pc.equal(_decode(model, ids), texts.fill_null(""))
    return pa.StructArray.from_arrays(
        [ids, ids.value_lengths().cast(pa.int64()), round_trip],
        ["token_ids", "n_tokens", "round_trip"],
    )


def _encode(model: PieceModel, transducer: Transducer, texts: pa.Array) -> pa.Array:
    normalised = [
        model.normaliser(text or b"") for text in texts.cast(pa.binary()).to_pylist()
    ]
    data, text_offsets = flatten_bytes(pa.array(normalised, pa.binary()))
    boundaries = np.append(transducer.cut_points(data), True)
    boundaries[text_offsets] = True
    boundaries = np.flatnonzero(boundaries)
    spans = binary_array(data, boundaries).dictionary_encode()

    paths = [pa.array([], pa.list_(pa.int32()))]
    for span_slice in bounded_slices(byte_lengths(spans.dictionary), _LATTICE_BYTES):
        ids, offsets = transducer.shortest_paths(
            *flatten_bytes(spans.dictionary[span_slice])
        )
        paths.append(pa.ListArray.from_arrays(offsets, ids))
    ids_by_span = pa.concat_arrays(paths).take(spans.indices)
    ids = ids_by_span.values.to_numpy()
    offsets = ids_by_span.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)]

    # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
    unknown_positions = np.flatnonzero(
        ids == np.argmax(model.kinds == PieceType.UNKNOWN)
    )
    repeated_unknowns = np.setdiff1d(
        np.intersect1d(unknown_positions, unknown_positions + 1), offsets
    )
    offsets = offsets - np.searchsorted(repeated_unknowns, offsets)
    return pa.ListArray.from_arrays(offsets, np.delete(ids, repeated_unknowns))


def _decode(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    surfaces = pa.array(model.surfaces)
    unknown_id = np.argmax(model.kinds == PieceType.UNKNOWN)
    strip_leading_space = model.normaliser.adds_space or model.normaliser.trims_spaces
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = []
    for row_slice in bounded_slices(lengths, _LATTICE_BYTES):
        ids = id_lists[row_slice].flatten().fill_null(-1).to_numpy()
        pieces = surfaces.take(
            np.where((ids >= 0) & (ids < len(surfaces)), ids, unknown_id)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths[row_slice]), pieces),
            b"",
        )
        stripped = (
            text.removeprefix(b" " * strip_leading_space) for text in joined.to_pylist()
        )
        texts.append(
            pa.array([text.decode(errors="replace") for text in stripped], pa.string())
        )
    return pc.if_else(id_lists.is_valid(), pa.concat_arrays(texts), None)
