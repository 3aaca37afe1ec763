"""Word splitting and helpers for running vectorised kernels over a DataFrame's text column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    split,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimeway.llm.ragged import RaggedArray, lengths_to_offsets
from rimeway.parallel import broadcast_to_tasks, register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SPACE_BYTE = ord(" ")

# To bound memory, a task processes at most this many bytes of text, plus one document, at a time.
CHUNK_SIZE = 2_000_000


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words, returning 0 for null text."""
    return coalesce(regexp_count(text, lit(f"{NON_WHITESPACE_PATTERN}+")), lit(0)).cast(
        "bigint"
    )


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first `count` words."""
    count = count.cast("int")
    segments = split(
        text, lit(f"(?<={NON_WHITESPACE_PATTERN})(?={WHITESPACE_PATTERN})"), count + 1
    )
    return array_join(F.slice(segments, 1, count), "")


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != SPACE_BYTE) & ((data < 0x09) | (data > 0x0D))


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def split_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return all words in order, and each text's offset into that word array."""
    in_word = is_word_byte(texts.values)
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[texts.offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_bytes = texts.values[in_word]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)


def iter_chunks(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Yield slices of `batch` whose string or list lengths in `column` total about `CHUNK_SIZE`."""
    values = batch[column]
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.unique(offsets // CHUNK_SIZE, return_index=True)[1]
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(values)]):
        yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: Column,
    kernel: Callable[..., Mapping],
    fields: str,
    *models: Any,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Return `doc_id` and the `fields` computed by `kernel` for each input row, without a shuffle.

    `kernel` receives a chunk of `column` as an Arrow array, followed by `models`, and returns an
    array for each field in the DDL string `fields`. The models are broadcast, so their size must
    not depend on the data. Columns in `beside` are passed through and placed after `doc_id`.
    """
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    input_df = df.select(doc_id, *beside, column.alias("value"))
    passthrough_schema = input_df.drop("value").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(fields)]).toNullable()
    arrow_schema = to_arrow_schema(schema)
    fetch_models = broadcast_to_tasks(df.sparkSession, models)

    def map_batches(batches):
        task_models = fetch_models()
        for batch in batches:
            for chunk in iter_chunks(batch, "value"):
                arrays = {name: chunk[name] for name in passthrough_schema.names}
                arrays |= kernel(chunk["value"], *task_models)
                yield pa.record_batch(arrays).select(arrow_schema.names).cast(
                    arrow_schema
                )

    return input_df.mapInArrow(map_batches, schema)


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def map_texts(
    docs: DataFrame,
    kernel: Callable[..., Mapping],
    fields: str,
    *models: Any,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Apply `map_column` to the full text of each document."""
    return map_column(docs, valid_utf8_text(), kernel, fields, *models, beside=beside)


def filter_texts(
    docs: DataFrame, predicate: Callable[..., np.ndarray], *models: Any
) -> DataFrame:
    """Keep the rows whose text satisfies `predicate`, which is called like a `map_texts` kernel."""
    fetch_models = broadcast_to_tasks(docs.sparkSession, models)

    def filter_batches(batches):
        task_models = fetch_models()
        for batch in batches:
            for chunk in iter_chunks(batch, "text"):
                yield chunk.filter(predicate(chunk["text"], *task_models))

    # Use temporary names because columns with a dot in their name can't be passed to Python tasks.
    renamed_df = docs.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns))
    )
    return renamed_df.mapInArrow(filter_batches, renamed_df.schema).toDF(*docs.columns)
