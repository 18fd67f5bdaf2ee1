"""Tests for table storage and for table consistency across job failures and reruns."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import submission_line
from tests.support import create_df, collect_sorted
from threadloom import schemas
from threadloom.operators.records import SUBMISSIONS
from threadloom.plans.selection import table_stats
from threadloom.sources.tables import Table


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", schemas.SUBMISSIONS)


@pytest.fixture
def lines(spark):
    # The truncated JSON line is synthetic test data.
    rows = [
        ("a", 0, submission_line(id="x")),
        ("a", 1, '{"cut'),
        ("b", 0, submission_line(score=0)),
    ]
    rows += [
        ("c", 5, submission_line(id="y")),
        ("c", 10, submission_line(id="x", score=99)),
    ]
    return create_df(spark, rows, schemas.LINES)


def test_replace_overwrites_rows_and_schema(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(2))
    table.append(spark.range(2, 3))
    old_folders = [str(Path(folder).parent) for folder in table.folders()]
    table.replace(table.read().select(F.col("id").cast("string").alias("name")))
    assert table.read().dtypes == [("name", "string")]
    assert collect_sorted(Table(spark, tmp_path).read()) == [("0",), ("1",), ("2",)]
    assert table.unused_folders() == old_folders


def test_missing_table_reads_as_empty_only_when_schema_is_given(spark, tmp_path, table):
    assert table.read().count() == 0
    assert collect_sorted(table_stats(spark, str(tmp_path))) == [
        ("post_comments", 0, 0),
        ("submissions", 0, 0),
    ]
    with pytest.raises(FileNotFoundError):
        Table(spark, table.path).read()
