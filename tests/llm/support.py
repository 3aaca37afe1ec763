"""Small test corpora and Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimeway.llm.tables import CORPUS_SCHEMAS
from tests.support.compare import create_df

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """value key size group stretch start total before position taken target document record
    shard slot order score kept ids n_tokens n_words fingerprint component_id rank side part _lane
    _place a.b""".split()


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an er on the ing re st ou tion é ß ña ly".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  leading and trailing  ",
    "no\N{NO-BREAK SPACE}break\x1c\x85 here",
    "nul\x00inside",
    "ÉÑ Straße İI 日本語 🙂 𠜎 e\N{COMBINING ACUTE ACCENT}",
    "a\r\nb\r\na\r\n\n \n \na",
    "<s> </s> <unk> <0x41> #*$%&|<>",
    "again " * 9,
    "x" * 700 + " " * 70 + "=-" * 40,
    generate_prose(0, 60_000),
]


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate text, a duplicate row and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), "one"),
        (5, "Two Words"),
        (None, generate_prose(1, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, the `extra_ddl` columns and `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        create_df(spark, f"doc_id bigint, text string{extra_ddl}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(directory: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Tables that are not provided are written empty."""
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), directory / f"{name}.parquet"
        )
    return str(directory)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None, shingle_words: int = 3) -> int:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    words = split_words((text or "").translate(lowercase_table))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    shingles = [
        " ".join(words[start : start + shingle_words]).encode() for start in starts
    ]
    bits = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    majority = ["01"[2 * column.count("1") > len(bits)] for column in zip(*bits)]
    return int("".join(majority) or "0", 2)


def reference_groups(fingerprints: Iterable[int], max_distance: int) -> dict[int, int]:
    """Map each unsigned fingerprint to the minimum of its connected component, by brute force."""
    codes = np.array(sorted(set(fingerprints)), np.uint64)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    labels = np.arange(len(codes))
    while (
        (min_labels := np.where(adjacency, labels, len(codes)).min(axis=1)) < labels
    ).any():
        labels = min_labels[min_labels]
    return dict(zip(codes.tolist(), codes[labels].tolist()))


def plain_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
