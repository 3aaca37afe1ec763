"""Helpers for building small DataFrames and comparing actual and expected results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimeway.plans.specifications import build_specification_sql
from rimeway.sources.raw import RAW_SCHEMAS


@cache
def specified_table(name: str, data_dir: str) -> pa.Table:
    """Run the named specification SQL in DuckDB against the raw tables in `data_dir`."""
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in RAW_SCHEMAS:
            conn.execute(f"create view {table} as from '{data_dir}/{table}.parquet'")
        return conn.sql(build_specification_sql(name)).to_arrow_table()


def get_specification_rows(name: str, data_dir: str) -> list[tuple]:
    return to_tuples(specified_table(name, data_dir))


def read_raw_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table)))


def grouped(pairs: Iterable[tuple]) -> dict:
    """Group (key, value) pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, in any row order. Doubles may differ in the 9th decimal."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-12, atol=2e-9, err_msg=field.name
            )
        elif not actual_col.equals(expected_col):
            mismatch_idx = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            actual_row, expected_row = (
                table.slice(mismatch_idx, 1).to_pylist() for table in (actual, expected)
            )
            raise AssertionError(f"found {actual_row}, expected {expected_row}")


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows`, using Arrow so that scans do not need a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def create_entries_df(spark: SparkSession, *entries: tuple) -> DataFrame:
    return create_df(spark, RAW_SCHEMAS["observation_entries"], entries)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(tuple(row) for row in rows)


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
