"""Staged file replacement with rollback on failure."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tillmart.sources import files

RETIRED = "_retired"


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def replacing(spark: SparkSession, root: str, pattern: str = "*") -> Iterator[str]:
    """Yield a staging directory for writing and validating new files in the same layout as ``root``.

    On success, staged paths matching ``pattern`` are moved into ``root``. If the block or a rename fails, changes
    to ``root`` are rolled back. Replaced files are archived under ``root/_retired`` and never deleted.
    """
    root = files.qualify_path(spark, root)
    run_id = new_run_id()
    staging_dir = f"{root}/_incoming-{run_id}"
    completed_moves: list[tuple[str, str]] = []

    def move_and_record(source: str, target: str) -> None:
        files.move(spark, source, target)
        completed_moves.append((source, target))

    try:
        yield staging_dir
        for staged_path in files.glob(
            spark, f"{files.escape_glob(staging_dir)}/{pattern}"
        ):
            relative_path = staged_path.removeprefix(f"{staging_dir}/")
            if files.exists(spark, f"{root}/{relative_path}"):
                move_and_record(
                    f"{root}/{relative_path}",
                    f"{root}/{RETIRED}/{run_id}/{relative_path}",
                )
            move_and_record(staged_path, f"{root}/{relative_path}")
    except BaseException:
        for source, target in reversed(completed_moves):
            files.move(spark, target, source)
        raise
    finally:
        file_system, path = files.resolve(spark, staging_dir)
        file_system.delete(path, True)
