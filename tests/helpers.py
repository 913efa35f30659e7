"""Test helpers for reading tables, comparing results and inspecting query execution."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, namedtuple
from datetime import datetime
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sectorsift.sources.tables import SCHEMAS


def rows_of(result: DataFrame | pa.Table) -> list:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    row_type = namedtuple("Row", table.column_names, rename=True)
    return [
        row_type(*values)
        for values in zip(*(column.to_pylist() for column in table.columns))
    ]


@cache
def table_rows(tables: str, name: str) -> list:
    return rows_of(pq.read_table(f"{tables}/{name}.parquet"))


def make_df(spark, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats to ten significant digits."""

    def normalize_value(value):
        if isinstance(value, float):
            return f"{value:.9e}"
        return value.timestamp() if isinstance(value, datetime) else value

    def to_multiset(rows) -> Counter:
        rows = rows_of(rows) if isinstance(rows, (DataFrame, pa.Table)) else rows
        return Counter(tuple(map(normalize_value, row)) for row in rows)

    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (unexpected, missing) == ([], [])


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, tables: str) -> None:
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{tables}/{name}.parquet"))
        expected = connection.sql(sql).to_arrow_table()
    assert expected.num_rows > 0
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)


def get_executed_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_python_operators(result: DataFrame) -> int:
    """Run the query and count the physical plan operators that each require a Python worker."""
    return len(re.findall(r"EvalPython|InArrow|InPandas", get_executed_plan(result)))


def get_shuffle_write_bytes(spark) -> int:
    """Return the session's cumulative shuffle write bytes, from the metrics of its single executor."""
    (source,) = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return source.metricRegistry().counter("shuffleBytesWritten").getCount()
