"""End-to-end CLI tests, from argument parsing to exit code."""

import pyarrow.parquet as pq
import pytest

from tests.support.chains import make_valid_feeds, write_csv, write_parquet, write_table
from tillmart.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = main([str(arg) for arg in args], spark)
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_list_shows_report_descriptions(run):
    exit_code, output = run("list")
    assert exit_code == 0 and "seven headline figures" in output


def test_failed_build_reports_step_and_exits_nonzero(run, messy_dir, tmp_path):
    exit_code, output = run(
        "build", tmp_path / "warehouse", tmp_path / "output", "--raw", messy_dir
    )
    assert exit_code == 1 and "stopped at the step stage: rejected_pos" in output
    assert not (tmp_path / "output/marts").exists()


def test_report_accepts_settings_and_parameters(run, sound_dir, tmp_path):
    (tmp_path / "chain.toml").write_text("vat_pct = 25")
    param_args = (
        "--set",
        'grain=["region"]',
        "--set",
        'measures=["sales"]',
        "--set",
        'filters={branch="tills = 2"}',
    )
    output_args = ("--out", tmp_path / "out", "--format", "csv")
    settings_args = ("--settings", tmp_path / "chain.toml")
    exit_code, _ = run(
        *settings_args,
        "report",
        "measures_any_grain",
        sound_dir,
        *param_args,
        *output_args
    )
    assert exit_code == 0
    assert [part.read_text() for part in (tmp_path / "out").glob("*.csv")] == [
        "region,sales\nHills,92.00\n"
    ]


def test_land_lines_writes_raw_and_quarantine_tables(run, sample_dir, tmp_path):
    assert run("land-lines", sample_dir, tmp_path)[0] == 0
    assert {path.stem for path in tmp_path.iterdir()} == {
        "raw_till_files",
        "quarantine_lines",
    }


def test_valid_rows_are_not_published_on_control_total_mismatch(run, tmp_path):
    feeds = make_valid_feeds()
    feeds["pos_sales"][3]["item_code"] = "UNLISTED"
    args = (
        write_parquet(tmp_path / "raw", **feeds),
        tmp_path,
        "--totals",
        write_csv(tmp_path / "csv", **feeds),
    )
    exit_code, output = run("publish-sound", *args)
    assert (
        exit_code == 1
        and "FY26\t300.00\t0.00" in output
        and "check: control_totals" in output
    )
    assert not (tmp_path / "output/marts").exists()


def test_merge_loads_csv_extracts(run, tmp_path):
    exit_code, output = run(
        "merge",
        tmp_path / "store",
        write_csv(tmp_path / "feeds", **make_valid_feeds()),
        1,
    )
    assert exit_code == 0 and "500.00" in output


def test_stream_processes_available_data_and_stops(run, tmp_path):
    write_table(
        tmp_path / "inbox/first.parquet", "pos_sales", make_valid_feeds()["pos_sales"]
    )
    exit_code, output = run(
        "stream", "daily-sales", tmp_path / "inbox", tmp_path / "store"
    )
    assert exit_code == 0 and "2025-02-28" in output
    assert run("stream", "facts", tmp_path / "inbox", tmp_path / "facts")[0] == 1
