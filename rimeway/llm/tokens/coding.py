"""SentencePiece encoding and decoding of whole documents, using shortest paths in a transducer.

Each function returns one row per input row, including duplicates and null ids, ignores all other
columns and requires no shuffle. See `read_model` for `model_path`.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from rimeway.llm.ragged import RaggedArray, lengths_to_offsets
from rimeway.llm.texts import map_column, map_texts
from rimeway.llm.tokens.model_file import read_model
from rimeway.llm.tokens.transducer import PieceTransducer
from rimeway.parallel import register_pickle_by_value

register_pickle_by_value(__name__)

_ENCODED_SCHEMA = "ids array<int>, n_tokens bigint"


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode each text without truncation, returning `doc_id`, token `ids` and `n_tokens`.

    No control ids are added. An empty text has no ids; a null text has null `ids` and 0 tokens.
    """
    return map_texts(
        docs, _encode_batch, _ENCODED_SCHEMA, PieceTransducer(read_model(model_path))
    )


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the `ids` column, returning `doc_id` and `text`, which is null where `ids` is null.

    Control ids produce no text. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 is replaced by U+FFFD.
    """
    transducer = PieceTransducer(read_model(model_path))
    ids = col("ids").cast("array<bigint>")
    decoded_df = map_column(encoded_df, ids, _decode_batch, "text binary", transducer)
    return decoded_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def encode_and_decode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Round-trip each text, returning the `encode` columns, `decoded` text and a `lossless` flag.

    Null and empty texts are lossless. A text is lossy if it contains the word boundary marker
    U+2581, which decodes as a space, or anything that the model's normaliser trims or rewrites.
    """
    fields = f"{_ENCODED_SCHEMA}, decoded string, lossless boolean"
    return map_texts(
        docs, _round_trip_batch, fields, PieceTransducer(read_model(model_path))
    )


def _encode_batch(texts: pa.Array, transducer: PieceTransducer) -> dict:
    ids = transducer.encode(texts)
    lists = pa.LargeListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())
    return {"ids": lists, "n_tokens": ids.lengths}


def _decode_batch(lists: pa.Array, transducer: PieceTransducer) -> dict:
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    ids = RaggedArray(
        lists.flatten().fill_null(-1).to_numpy(), lengths_to_offsets(lengths)
    )
    return {
        "text": pc.if_else(lists.is_valid(), transducer.decode(ids).to_binary(), None)
    }


def _round_trip_batch(texts: pa.Array, transducer: PieceTransducer) -> dict:
    encoded = _encode_batch(texts, transducer)
    decoded = _decode_batch(encoded["ids"], transducer)["text"].cast(texts.type)
    return {
        **encoded,
        "decoded": decoded,
        "lossless": pc.equal(decoded, texts).fill_null(True),
    }
