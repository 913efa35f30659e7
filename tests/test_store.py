"""Test `StoredTable` replace, append and merge operations, including recovery from a failed write."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from sectorsift.sources import store
from tests.helpers import assert_same_rows

SCHEMA = "key string, value int"


@pytest.fixture
def table(spark, tmp_path):
    return store.StoredTable(spark, f"{tmp_path}/table [1] {{a,b}}", SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert (
        table.read().dtypes == [("key", "string"), ("value", "int")]
        and table.read().isEmpty()
    )


def test_writes_apply_in_order(table, rows):
    table.append(rows(("dropped", 0)))
    table.replace(rows(("a", 1), ("a", 2), ("b", 3), ("c", 4)))
    table.merge(rows(("a", 5), ("d", 6)))
    table.merge(rows(("d", 7)), keys=rows(("b", 0), ("d", 0), ("absent", 0)))
    table.append_missing(rows(("b", 8), ("c", 9)))
    assert_same_rows(table.read(), [("a", 5), ("b", 8), ("c", 4), ("d", 7)])
    assert table.obsolete_folders() == [f"{table.folder}/000001-append"]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(("a", 2)).selectExpr("key", "int(raise_error('stopped')) AS value")
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(rows(("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


def test_table_is_compacted_after_max_merges(table, rows, monkeypatch):
    monkeypatch.setattr(store, "MAX_MERGES", 2)
    for value in range(4):
        table.merge(rows(("a", value), (str(value), value)))
    assert len(table.current_folders()) == 2
    assert_same_rows(table.read(), [("a", 3), ("0", 0), ("1", 1), ("2", 2), ("3", 3)])
