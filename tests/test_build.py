"""Tests for build steps, the pre-publish quality gate and restarts."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support.chains import make_valid_feeds, write_parquet
from tillmart.quality.reconciliation import warehouse_fingerprint
from tillmart.sources import files
from tillmart.sources.swap import RETIRED, replacing

VALID_FINGERPRINT = (5, 500, 277, 135)


def get_step_statuses(build):
    steps_df = (
        build.audit.read("run_log").where(f"run_no = {build.run_no}").orderBy("step_no")
    )
    return [row.status for row in steps_df.collect()]


def test_failed_rename_rolls_back_and_retains_previous_versions(
    spark, tmp_path, monkeypatch
):
    def replace_files(text):
        with replacing(spark, str(tmp_path)) as staging_dir:
            for name in "ab":
                files.write_text(spark, f"{staging_dir}/{name}", text)

    def failing_move(spark, source, target, original_move=files.move):
        if "_incoming" in source and source.endswith("b"):
            raise OSError("the store is away")
        original_move(spark, source, target)

    replace_files("first")
    replace_files("second")
    monkeypatch.setattr(files, "move", failing_move)
    with pytest.raises(OSError):
        replace_files("third")
    assert [(tmp_path / name).read_text() for name in "ab"] == ["second"] * 2
    assert [path.read_text() for path in tmp_path.glob(f"{RETIRED}/*/[ab]")] == [
        "first"
    ] * 2
