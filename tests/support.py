"""Helpers for building small test tables and comparing results."""

import math
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadloom.sources.dataset import TABLE_SCHEMAS


def arrow_table(rows, schema):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema))


def create_vector_df(spark, nums, vectors, schema):
    return create_df(
        spark, zip(np.asarray(nums).tolist(), np.asarray(vectors).tolist()), schema
    )


def collect_sorted(df):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    return sorted(
        (tuple(row) for row in df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def nums_and_matrix(table, column):
    """Return an Arrow table's sorted ``num`` values and a list column as a matrix in the same row order."""
    table = table.sort_by("num")
    return table["num"].to_numpy(), np.array(table[column].to_pylist(), np.float64)


def read_table(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet"))


def write_dataset(output_dir, tables):
    """Write all input tables to ``output_dir`` as Parquet. Any not in ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(statement, data_dir, tables=TABLE_SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def final_plan(df):
    """Execute ``df`` and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, action):
    """Call ``action`` and return its result and the total shuffle write bytes of its jobs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stage_shuffle_bytes():
        jvm_context.listenerBus().waitUntilEmpty()
        empty_list = spark._jvm.java.util.ArrayList()
        quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            jvm_context.statusStore()
            .stageList(empty_list, False, False, quantiles, empty_list)
            .iterator()
        )
        while stages.hasNext():
            stage = stages.next()
            yield stage.stageId(), stage.shuffleWriteBytes()

    baseline_stage_id, _ = next(iter_stage_shuffle_bytes(), (-1, 0))
    result = action()
    return result, sum(
        size
        for _, size in takewhile(
            lambda stage: stage[0] > baseline_stage_id, iter_stage_shuffle_bytes()
        )
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert len(actual) == len(expected)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or _is_close(got, wanted), f"{got} differs from {wanted}"


def _normalize_type(data_type):
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_normalize_type(data_type.value_type)]
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).removeprefix("large_").removesuffix("_view")


def _sorted_rows(table):
    rows = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        for row in table.to_pylist()
    )
    return sorted(
        rows,
        key=lambda row: repr(
            [value for value in row if not isinstance(value, (float, list))]
        ),
    )


def _is_close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
