"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from linklore.catalog import get_sql_definition
from linklore.operators.links import parse_adjacency
from linklore.sources.crawl import SCHEMAS
from tests.crawls import ARROW_TYPES


class QueryRun(NamedTuple):
    name: str
    data_dir: str
    result: pa.Table


def runs(*query_names: str, on=("sample", "awkward")):
    """Parametrize the ``query`` fixture with each named query on each crawl in ``on``.

    On the edge-case crawl (``"awkward"``), queries are forced to use their large-input plans.
    """
    cases = [
        pytest.param((name, crawl), id=f"{name}-{crawl}")
        for name in query_names
        for crawl in on
    ]
    return pytest.mark.parametrize("query", cases, indirect=True)


def make_df(spark, schema: str, values) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars if ``schema`` has one column."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(", "))
    ]
    records = [value if len(fields) > 1 else (value,) for value in values]
    columns = {
        name: pa.array([row[i] for row in records], dtype)
        for i, (name, dtype) in enumerate(fields)
    }
    return spark.createDataFrame(pa.table(columns))


def make_adjacency(spark, lines, id_type="long") -> DataFrame:
    return parse_adjacency(make_df(spark, "line string", lines), id_type)


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-float columns with nulls first."""
    table = _as_table(result)
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sort_key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    return sorted(
        records,
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices],
    )


def collect_by_key(result: DataFrame | pa.Table) -> dict:
    """Map the first column, which must be unique, to the values of the remaining columns."""
    records = rows(result)
    values_by_key = {
        key: values[0] if len(values) == 1 else tuple(values)
        for key, *values in records
    }
    assert len(values_by_key) == len(records)
    return values_by_key


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against a crawl in DuckDB."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return conn.sql(get_sql_definition(name)).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual_table = _as_table(actual)
    assert _columns(actual_table) == _columns(expected)
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        rows(actual_table), rows(expected), strict=True
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def targets_by_page(data_dir: str) -> dict[int, list[int]]:
    """Return the adjacency list of every page in a crawl, including duplicate links."""
    targets = defaultdict(list)
    for _, _, src, dst in rows(run_sql("link_edges", data_dir)):
        targets[src].append(dst)
    return {page: targets[page] for (page,) in rows(run_sql("all_pages", data_dir))}


def part_files(output_dir: Path) -> list[str]:
    """Read the text of each part file in an output directory."""
    return [part.read_bytes().decode() for part in sorted(output_dir.glob("part-*"))]


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
