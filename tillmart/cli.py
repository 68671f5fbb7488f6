"""Build validated sales, cost and budget marts from POS and ledger extracts, and run reports on them."""

import csv
import inspect
import logging
import re
import sys
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillmart.catalog import open_tables
from tillmart.errors import QualityGateError, TillmartError
from tillmart.incremental.costs import apply_costs
from tillmart.incremental.ledger import replace_ledger_months
from tillmart.incremental.lines import SalesLineStore, merge_loads
from tillmart.landing.csv_feeds import land_feeds
from tillmart.landing.till_files import FILE_LINES_SCHEMA, land_pos_file_lines
from tillmart.plans.build import POLICIES, Build
from tillmart.plans.refresh import Refresh, standing
from tillmart.plans.sound_build import ValidatedBuild
from tillmart.progress import STEPS
from tillmart.publishing.shares import publish_shares
from tillmart.quality.checks import check_warehouse
from tillmart.registry import REPORTS
from tillmart.schemas import FEED_COLUMNS, LINEAGE_COLUMNS, raw_schema
from tillmart.session import session_builder
from tillmart.settings import Settings
from tillmart.sources.csv_dialect import CSV_OPTIONS
from tillmart.sources.scratch import scratch_folder
from tillmart.sources.store import TableStore
from tillmart.sources.swap import new_run_id
from tillmart.streaming import monitors, runner, sales
from tillmart.tables import Tables
from tillmart.warehouse import Warehouse

STREAM_JOBS = (
    "facts",
    "daily-sales",
    "discount-alerts",
    "feed-quality",
    "silent-branches",
)

_SOURCE_HELP = "a warehouse, published marts, or raw feeds as Parquet"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 on a quality gate failure, an integrity error or a missing table."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, report_func in REPORTS.items():
            print(f"{name:28}{_get_doc_summary(report_func)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    settings = Settings.from_toml(args.settings.read_text()) if args.settings else None
    try:
        args.run(spark or session_builder().getOrCreate(), settings, args)
    except (TillmartError, AnalysisException) as error:
        print(f"tillmart: {error}", file=sys.stderr)
        return 1
    return 0


def _build(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Land, stage, model, check and publish, stopping at the first failure."""
    build = Build(
        Warehouse(spark, args.warehouse, settings, args.raw), args.output, args.feeds
    )
    try:
        if args.resume:
            build.resume(args.policy, args.stop_after)
        else:
            build.run(args.policy, args.start_at, args.stop_after)
    finally:
        for outcome in build.outcomes:
            print(f"{outcome.step:12}{outcome.status:9}{outcome.reason or ''}")
    if "export" in build.results:
        print(f"published: {build.marts.root}")


def _refresh(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Load a batch of daily POS files into a warehouse and republish it."""
    lines = TableStore(spark, args.delivery).read("pos_file_lines", FILE_LINES_SCHEMA)
    refresh = Refresh(Warehouse(spark, args.warehouse, settings), args.output, lines)
    refresh.run(args.policy)
    _show(standing(refresh))


def _publish_sound(
    spark: SparkSession, settings: Settings | None, args: Namespace
) -> None:
    """Quarantine rows and branches that fail validation, and publish the rest without waivers."""
    job = ValidatedBuild(
        spark, open_tables(spark, args.source, settings), args.work_dir
    )
    job.separate()
    _show(job.quarantine.read("held_back").orderBy("fiscal_year"))
    if args.totals:
        _show(
            job.publish(_read_landed_feed(spark, args.totals, "finance_control_totals"))
        )
        for outcome in job.build.outcomes:
            if outcome.status == "failed":
                raise QualityGateError(
                    f"the build stopped at the step {outcome.step}: {outcome.reason}"
                )


def _share(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Publish a data share of the marts for each branch."""
    _show(
        publish_shares(
            spark, open_tables(spark, args.marts, settings), args.target
        ).orderBy("branch_code")
    )


def _check(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Run the sixteen data quality checks on a warehouse without modifying it."""
    result = check_warehouse(
        spark,
        open_tables(spark, args.warehouse, settings),
        TableStore(spark, args.reports),
    )
    _show(result.report)
    if result.broken:
        raise QualityGateError(f"failed checks: {', '.join(result.broken)}")


def _report(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Print or save a report, profile, table or estimate."""
    result = REPORTS[args.name](
        spark, open_tables(spark, args.source, settings), **dict(args.set)
    )
    _write_or_show(result if args.out else result.orderBy(result.columns), args)


def _sql(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Run an ad hoc Spark SQL query against any raw, staging or star schema table."""
    tables = open_tables(spark, args.source, settings)
    tables.create_views(
        *{
            token
            for token in re.findall(r"\w+", args.statement.lower())
            if token in tables
        }
    )
    _write_or_show(spark.sql(args.statement), args)


def _land_lines(
    spark: SparkSession, settings: Settings | None, args: Namespace
) -> None:
    """Land daily POS files from a table of their text lines."""
    _show(
        land_pos_file_lines(spark, args.source, args.target)
        .groupBy("is_malformed")
        .count()
    )


def _merge(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Merge a batch of POS extracts into the sales line store."""
    raw_sales = _read_landed_feed(spark, args.feeds, "pos_sales")
    _show(
        merge_loads(
            SalesLineStore(spark, args.store, settings or Settings()),
            {args.load_no: raw_sales},
        )
    )


def _restate_costs(
    spark: SparkSession, settings: Settings | None, args: Namespace
) -> None:
    """Apply a batch of supplier costs to the sales fact table."""
    warehouse = Warehouse(spark, args.warehouse, settings)
    _save_amendment_report(
        apply_costs(
            warehouse, _read_landed_feed(spark, args.feeds, "item_cost_history")
        ),
        args,
    )


def _reload_ledger(
    spark: SparkSession, settings: Settings | None, args: Namespace
) -> None:
    """Overwrite the stored ledger months that appear in a new batch."""
    ledger_updates = _read_landed_feed(spark, args.feeds, "gl_opex_monthly")
    _save_amendment_report(
        replace_ledger_months(
            Warehouse(spark, args.warehouse, settings), ledger_updates
        ),
        args,
    )


def _stream(spark: SparkSession, settings: Settings | None, args: Namespace) -> None:
    """Run a streaming job that updates a table from raw POS rows arriving in a directory."""

    def load_master_data() -> Tables:
        if args.source is None:
            raise TillmartError(f"the job {args.job} needs --source")
        return open_tables(spark, args.source, settings)

    settings = load_master_data().settings if args.source else settings or Settings()
    match args.job:
        case "facts":
            job = sales.SalesFactStream(
                spark, args.store, load_master_data().stg_costs, settings
            )
        case "daily-sales":
            job = sales.DailySalesStream(spark, args.store, settings)
        case "discount-alerts":
            job = sales.DiscountAlertStream(spark, args.store, settings)
        case "feed-quality":
            job = monitors.FeedQualityStream(spark, args.store, load_master_data())
        case _:
            job = monitors.SilentBranchStream(spark, args.store, settings)
    stream = runner.read_till_stream(spark, args.inbox, args.files_per_batch)
    runner.start(
        job, stream, f"{args.store}/checkpoint", args.interval
    ).awaitTermination()
    _show(job.result())


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillmart", description=__doc__)
    parser.add_argument(
        "--settings", type=Path, help="a TOML file of the chain's conventions"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the reports.")

    def add_command(name: str, handler: Callable) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        return subparser

    def add_command_with_output(name: str, handler: Callable) -> ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--out", help="a new folder to store the rows in, instead of printing them"
        )
        subparser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
        return subparser

    build = add_command("build", _build)
    build.add_argument(
        "warehouse", help="the folder of the raw, staging and star tables"
    )
    build.add_argument(
        "output", help="the folder of the marts, the signed P&L and the audit reports"
    )
    input_group = build.add_mutually_exclusive_group()
    input_group.add_argument("--feeds", help="a folder of CSV feeds to land first")
    input_group.add_argument(
        "--raw", help="a folder of feeds that have already landed as Parquet"
    )
    build.add_argument(
        "--policy",
        choices=POLICIES,
        default="strict",
        help="which findings stop the build",
    )
    start_group = build.add_mutually_exclusive_group()
    start_group.add_argument("--start-at", choices=STEPS, help="the first step to run")
    start_group.add_argument(
        "--resume", action="store_true", help="start at the first unfinished step"
    )
    build.add_argument(
        "--stop-after", choices=STEPS, default=STEPS[-1], help="the last step to run"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("warehouse")
    refresh.add_argument("output")
    refresh.add_argument(
        "delivery", help="the folder that holds pos_file_lines.parquet"
    )
    refresh.add_argument(
        "--policy",
        choices=POLICIES,
        default="strict",
        help="which findings stop the refresh",
    )

    publish_sound = add_command("publish-sound", _publish_sound)
    publish_sound.add_argument("source", help="a warehouse, or raw feeds as Parquet")
    publish_sound.add_argument(
        "work_dir",
        help="the folder for the sound feeds, the quarantine and what is built",
    )
    publish_sound.add_argument(
        "--totals",
        help="the folder of finance's totals for the rest; needed to publish",
    )

    share = add_command("share", _share)
    share.add_argument("marts", help="the published marts")
    share.add_argument("target", help="the folder of the shares")

    check = add_command("check", _check)
    check.add_argument("warehouse")
    check.add_argument(
        "reports",
        help="the folder for the check report, the reconciliation and the fingerprint",
    )

    report = add_command_with_output("report", _report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="see the command list"
    )
    report.add_argument("source", help=_SOURCE_HELP)
    report.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        help="a parameter as name=TOML-value",
    )

    sql = add_command_with_output("sql", _sql)
    sql.add_argument("source", help=_SOURCE_HELP)
    sql.add_argument("statement")

    land_lines = add_command("land-lines", _land_lines)
    land_lines.add_argument(
        "source", help="the folder that holds pos_file_lines.parquet"
    )
    land_lines.add_argument(
        "target", help="the folder for the raw rows and the quarantine"
    )

    merge = add_command("merge", _merge)
    merge.add_argument("store", help="the folder of the stored lines")
    merge.add_argument("feeds", help="the folder of the delivered CSV files")
    merge.add_argument(
        "load_no",
        type=int,
        help="the delivery's number; repeat it to redo an interrupted load",
    )

    for name, handler in (
        ("restate-costs", _restate_costs),
        ("reload-ledger", _reload_ledger),
    ):
        amendment = add_command_with_output(name, handler)
        amendment.add_argument("warehouse")
        amendment.add_argument("feeds", help="the folder of the delivered CSV files")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox", help="the folder in which Parquet files of raw till rows arrive"
    )
    stream.add_argument(
        "store", help="a folder of this job's own, for its tables and its checkpoint"
    )
    stream.add_argument("--source", help="where the costs, branches and items are")
    stream.add_argument(
        "--interval", help="such as '5 minutes'; without one, stop once caught up"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _read_landed_feed(spark: SparkSession, feed_dir: str, feed: str) -> DataFrame:
    temp_warehouse = Warehouse(spark, scratch_folder(spark, "delivery"))
    land_feeds(temp_warehouse, feed_dir, temp_warehouse.store, [feed])
    return temp_warehouse.store.read(f"raw_{feed}", raw_schema(feed)).select(
        *FEED_COLUMNS[feed], *LINEAGE_COLUMNS
    )


def _parse_parameter(text: str) -> tuple[str, object]:
    try:
        (pair,) = tomllib.loads(text).items()
    except ValueError as error:
        raise ArgumentTypeError(
            f"expected name=value, with text in quotes: {error}"
        ) from error
    return pair


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _save_amendment_report(report: DataFrame, args: Namespace) -> None:
    """Save the amendment report in the warehouse, since a rerun would report no changes, then output it."""
    amendment_store = TableStore(report.sparkSession, f"{args.warehouse}/amendments")
    _write_or_show(
        amendment_store.keep(f"{new_run_id()}-{args.command}", report).orderBy(
            report.columns
        ),
        args,
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.out:
        df.write.save(
            args.out, args.format, **(CSV_OPTIONS if args.format == "csv" else {})
        )
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
