"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import math
import tomllib
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from tillmart.schemas import FEED_COLUMNS
from tillmart.sql_models import SqlModels

RESULT_COLUMNS = tomllib.loads(
    Path(__file__).with_name("result_columns.toml").read_text()
)


class DuckDBOracle:
    """In-process DuckDB test oracle with a view for each feed in a directory."""

    def __init__(self, feeds_dir: str, models: SqlModels | None = None):
        self.models = models or SqlModels()
        self.connection = duckdb.connect()
        for feed in (*FEED_COLUMNS, "pos_file_lines"):
            if (path := Path(feeds_dir, f"{feed}.parquet")).exists():
                self.connection.execute(f"create view {feed} as select * from '{path}'")

    def rows(self, query: str) -> list[tuple]:
        return self.connection.sql(self.models.expand(query)).fetchall()

    def assert_matches(self, df: DataFrame, model_name: str) -> None:
        expected = self.connection.sql(self.models.statement(model_name))
        assert df.columns == expected.columns
        if model_name in RESULT_COLUMNS:
            assert_declared_schema(df, model_name)
        assert_same_rows(df.collect(), expected.fetchall())


def assert_declared_schema(df: DataFrame, result_name: str) -> None:
    assert ", ".join(map(" ".join, df.dtypes)) == " ".join(
        RESULT_COLUMNS[result_name].split()
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an instrumented DataFrame and an accumulator counting the rows that later jobs read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    return df.where(count_row_udf()), rows_read


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert multiset equality of rows, comparing floats to nine digits and all other values exactly."""
    actual = sorted(map(tuple, actual), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}, expected {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time of every path under a directory, to verify later that none was rewritten."""
    mtimes = {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}
    assert mtimes, f"{directory} is empty"
    return mtimes


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-7)
    return ours == theirs
