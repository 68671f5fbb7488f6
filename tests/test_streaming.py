"""Streaming tests: after a crash between write and checkpoint commit, a restarted stream must match the batch result."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.chains import make_messy_feeds, make_pos_row, write_table
from tests.support.compare import DuckDBOracle, assert_same_rows, with_read_counter
from tests.support.traffic import measuring_traffic
from tillmart import open_tables
from tillmart.operators import joins
from tillmart.sources.batched import KeyedTable
from tillmart.staging import till_lines
from tillmart.streaming.monitors import FeedQualityStream, SilentBranchStream
from tillmart.streaming.runner import process_available, read_till_stream
from tillmart.streaming.sales import (
    DailySalesStream,
    DiscountAlertStream,
    SalesFactStream,
)


class CrashAfterWrite:
    """Job wrapper that writes a micro-batch, then fails before Spark commits it to the checkpoint."""

    def __init__(self, job):
        self.job = job

    def update(self, batch_df, batch_id):
        self.job.update(batch_df, batch_id)
        raise OSError("the machine was lost")


@pytest.fixture
def deliver(spark, tmp_path):
    def deliver_batch(job, rows):
        input_dir = tmp_path / "inbox"
        write_table(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", "pos_sales", rows
        )
        return process_available(
            job,
            read_till_stream(spark, str(input_dir), files_per_batch=1),
            f"{tmp_path}/checkpoint",
        )

    return deliver_batch


@pytest.fixture
def replay(deliver):
    def replay_with_crash(job):
        rows = make_messy_feeds()["pos_sales"]
        deliver(job, rows[:1500])
        with pytest.raises(StreamingQueryException, match="the machine was lost"):
            deliver(CrashAfterWrite(job), rows[1500:2000])
        return deliver(job, rows[2000:])

    return replay_with_crash


@pytest.fixture
def oracle(messy_dir):
    return DuckDBOracle(messy_dir)


def test_the_facts_equal_the_batch_build(spark, messy_dir, oracle, replay, tmp_path):
    job = SalesFactStream(spark, str(tmp_path), open_tables(spark, messy_dir).stg_costs)
    replay(job)
    oracle.assert_matches(job.sales.current().drop("source_file"), "fact_sales")
    oracle.assert_matches(job.voids.current().drop("source_file"), "fact_voids")
    oracle.assert_matches(job.lines.quarantine.current(), "pos_rejects")


def test_daily_sales_count_transaction_split_across_batches_once(
    spark, oracle, replay, tmp_path
):
    expected = oracle.rows("""
        select branch_code, txn_date, count(*) filter (fate = 'sale'),
            count(distinct txn_id) filter (txn_type = 'SALE'),
            round(sum(if(fate = 'sale', net_incl, 0)) / 1.15, 2)::decimal(18, 2),
            round(sum(if(fate = 'void', net_incl, 0)) / 1.15, 2)::decimal(18, 2)
        from judged_till_rows where fate in ('sale', 'void') group by all
        """)
    assert_same_rows(replay(DailySalesStream(spark, str(tmp_path))).collect(), expected)


def test_discount_alerts_match_brute_force_result(spark, oracle, replay, tmp_path):
    gross_totals = Counter()
    discount_totals = Counter()
    lines = oracle.rows(
        "select branch_code, txn_date, qty * unit_price_incl, discount_incl from stg_sales"
    )
    for branch, txn_date, gross, discount in lines:
        for window_end in (txn_date + timedelta(offset) for offset in range(28)):
            if window_end.isoweekday() == 7:
                gross_totals[branch, window_end] += gross
                discount_totals[branch, window_end] += discount
    alert_keys = [
        key for key in gross_totals if 0 < gross_totals[key] < 50 * discount_totals[key]
    ]
    expected = [
        (*key, float(100 * discount_totals[key] / gross_totals[key]))
        for key in alert_keys
    ]
    alerts_df = replay(DiscountAlertStream(spark, str(tmp_path)))
    assert_same_rows(alerts_df.drop("gross_sales", "discount").collect(), expected)


def test_correction_retracts_discount_alert(spark, deliver, tmp_path):
    job = DiscountAlertStream(spark, str(tmp_path))
    assert (
        deliver(
            job, [make_pos_row(discount_incl="9.00", source_file="pos_sales_b.csv")]
        ).count()
        == 4
    )
    assert deliver(job, [make_pos_row(txn_type="VOID")]).isEmpty()


def test_feed_quality_does_not_double_count_replayed_batch(
    spark, messy_dir, oracle, replay, tmp_path
):
    expected = oracle.rows("""
        select source_file, count(*), count(reason), count(*) filter (ok and branch_code <> raw.branch_code),
            count(*) filter (ok and branch_code not in (select branch_code from dim_branch)),
            count(*) filter (ok and item_code not in (select item_code from dim_item)),
            count(*) filter (ok and loaded_at::date - txn_date > 45)
        from (select *, reason is null as ok from typed_till_rows) group by all
        """)
    assert_same_rows(
        replay(
            FeedQualityStream(spark, str(tmp_path), open_tables(spark, messy_dir))
        ).collect(),
        expected,
    )


def test_silent_periods_match_gaps_between_events(spark, oracle, replay, tmp_path):
    timestamps_by_branch = defaultdict(list)
    events = oracle.rows(
        "select branch_code, txn_ts from typed_till_rows where reason is null and cashier <> 'TEST'"
    )
    for branch, event_time in events:
        if datetime(2024, 3, 1) <= event_time < datetime(2027, 3, 1):
            timestamps_by_branch[branch].append(event_time)
    expected = [
        (branch, start, end, int((end - start).total_seconds()))
        for branch, timestamps in timestamps_by_branch.items()
        for start, end in pairwise(sorted(timestamps))
        if end - start > timedelta(hours=120)
    ]
    assert_same_rows(
        replay(SilentBranchStream(spark, str(tmp_path))).collect(), expected
    )


def test_late_event_shortens_silent_period(spark, deliver, tmp_path):
    job = SilentBranchStream(spark, str(tmp_path))
    deliver(
        job,
        [
            make_pos_row(txn_datetime=ts)
            for ts in ("2025-03-06 12:00:00", "2025-03-16 12:00:01")
        ],
    )
    gaps_df = deliver(job, [make_pos_row(txn_datetime="2025-03-11 12:00:00")])
    assert [(row.silent_from.day, row.silent_seconds) for row in gaps_df.collect()] == [
        (11, 120 * 3600 + 1)
    ]


def test_large_batches_produce_same_facts_and_quarantine(
    spark, messy_dir, oracle, replay, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "SHUFFLE_LIMIT_BYTES", -1)
    test_the_facts_equal_the_batch_build(spark, messy_dir, oracle, replay, tmp_path)


def test_large_batch_parses_valid_rows_once(
    spark, sound_dir, deliver, tmp_path, monkeypatch
):
    original_type_rows = till_lines.type_rows
    read_counters = []

    def counting_type_rows(raw_df, *passthrough_columns):
        counted_df, counter = with_read_counter(raw_df)
        read_counters.append(counter)
        return original_type_rows(counted_df, *passthrough_columns)

    monkeypatch.setattr(joins, "SHUFFLE_LIMIT_BYTES", -1)
    monkeypatch.setattr(till_lines, "type_rows", counting_type_rows)
    job = SalesFactStream(spark, str(tmp_path), open_tables(spark, sound_dir).stg_costs)
    invalid_rows = [make_pos_row("X1", qty="x"), make_pos_row(None)]
    assert (
        deliver(
            job, [*(make_pos_row(f"T{i}") for i in range(200)), *invalid_rows]
        ).count()
        == 200
    )
    assert sum(counter.value for counter in read_counters) == 200 + 2 * len(
        invalid_rows
    )
    assert_same_rows(
        job.lines.quarantine.current().select("reason").collect(),
        [("bad_number",), ("bad_key",)],
    )


def test_deletes_over_broadcast_limit_do_not_shuffle_full_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable(session, str(tmp_path), "id bigint, version int", ["id"])
    table.add(0, session.range(5000).selectExpr("id", "0 as version"))
    table.swap(
        1, session.range(100), session.range(50).selectExpr("id", "1 as version")
    )
    with measuring_traffic(session) as metrics:
        rows = table.current().collect()
    assert_same_rows(
        rows,
        [*((key, 1) for key in range(50)), *((key, 0) for key in range(100, 5000))],
    )
    assert 0 < metrics.shuffled_rows < 500
