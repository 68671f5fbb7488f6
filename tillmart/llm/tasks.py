"""Helpers for running vectorised Arrow code in Spark tasks, on size-bounded record batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tillmart
from tillmart.sources import files
from tillmart.sources.scratch import scratch_folder

# Intermediate arrays built from a slice of text use roughly 50x its size in memory.
SLICE_BYTES = 2 * 1024 * 1024

Columns = Mapping[str, object]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_applications_with_library: set[str] = set()


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-bounded record batch (slice) of ``df``."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, passed as an ordered iterator of slices."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def run(batches):
        return map(
            build_batch,
            func(chunk for batch in batches for chunk in _split_batch(batch)),
        )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. Groups are not sliced, so the caller must bound their size."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def run(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(func(_to_record_batch(group))))

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but for two DataFrames cogrouped by ``keys``. Either group may be empty."""
    build_batch = _make_batch_builder(left.sparkSession, schema)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(
                func(_to_record_batch(left_group), _to_record_batch(right_group))
            )
        )

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def make_arrow_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It receives slices of the input columns and must return one value per row."""
    _configure_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): column for i, column in enumerate(columns)})
        results = [
            pa.array(func(*chunk.columns), arrow_type) for chunk in _split_batch(batch)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _configure_session(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def _configure_session(spark: SparkSession) -> None:
    """Ship the library and, unless a limit is already set, cap Arrow batch size to avoid slicing and save memory."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors. If it was loaded from an archive, they already have it."""
    package_dir = Path(tillmart.__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(spark, f"{scratch_folder(spark, 'library')}.zip")
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _applications_with_library.add(app_id)
