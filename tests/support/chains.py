"""Synthetic feeds for two small retail chains: one valid, and one with every known data quality issue."""

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillmart.functions.fiscal import MONTH_NAMES, months_after
from tillmart.schemas import FEED_COLUMNS, LINEAGE_COLUMNS, POS_COLUMNS

Feeds = dict[str, list[dict]]


def make_pos_row(
    txn_id: str | None = "T1", line_no: str | None = "1", **overrides: object
) -> dict:
    """Build a valid POS sale row worth 100.00 excluding VAT, with optional field overrides."""
    values = (
        txn_id,
        line_no,
        "2025-03-03 12:00:00",
        "AAA1",
        "K1",
        "PIE",
        "1",
        "115.00",
        "0.00",
        "Card",
        "SALE",
    )
    lineage = {"source_file": "pos_sales_a.csv", "loaded_at": datetime(2025, 4, 1)}
    return {**dict(zip(POS_COLUMNS, values)), **lineage, **overrides}


def make_feed_records(feed: str, *rows: Sequence) -> list[dict]:
    return [dict(zip(FEED_COLUMNS[feed], row, strict=True)) for row in rows]


def write_table(path: Path, feed: str, rows: Sequence[Mapping]) -> None:
    columns = (
        list(rows[0]) if rows else [*FEED_COLUMNS[feed], *_EXTRA_COLUMNS.get(feed, ())]
    )
    schema = pa.schema(
        (name, pa.timestamp("us") if name == "loaded_at" else pa.string())
        for name in columns
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_parquet(output_dir: Path, **feeds: Sequence[Mapping]) -> str:
    """Write all eight feeds as raw Parquet tables. Omitted feeds are written as empty tables."""
    for feed in FEED_COLUMNS:
        write_table(output_dir / f"{feed}.parquet", feed, feeds.get(feed, []))
    return str(output_dir)


def write_csv(output_dir: Path, **feeds: Sequence[Mapping]) -> str:
    """Write the given feeds as source CSV files, without lineage columns."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for feed, rows in feeds.items():
        columns = [name for name in rows[0] if name not in LINEAGE_COLUMNS]
        for source_file in {row.get("source_file") for row in rows}:
            with open(
                output_dir / (source_file or f"{feed}.csv"),
                "w",
                newline="",
                encoding="utf-8",
            ) as file:
                writer = csv.DictWriter(file, columns, extrasaction="ignore")
                writer.writeheader()
                writer.writerows(
                    row for row in rows if row.get("source_file") == source_file
                )
    return str(output_dir)


def make_valid_feeds() -> Feeds:
    """Build valid feeds for two branches across a fiscal year boundary, with hand-calculated control totals."""
    february = "28/02/2025 18:30"
    march = "2025-03-01 12:00:00"
    extract_b = {"source_file": "pos_sales_b.csv"}
    return {
        "pos_sales": [
            make_pos_row(
                "T1", "1", txn_datetime=february, qty="2", discount_incl="23.00"
            ),
            make_pos_row(
                "T1",
                "2",
                txn_datetime=february,
                item_code="cola",
                unit_price_incl="23.00",
            ),
            make_pos_row(
                "T1",
                "1",
                txn_datetime="2025-02-28 18:30:00",
                qty="2",
                discount_incl="23.00",
                **extract_b,
            ),
            make_pos_row(
                "T2",
                "1",
                txn_datetime=march,
                branch_code="aaa-1 ",
                qty="3",
                **extract_b,
            ),
            make_pos_row(
                "T3", "1", txn_datetime=march, qty="-1", txn_type="REFUND", **extract_b
            ),
            make_pos_row("T4", "1", txn_datetime=march, txn_type="VOID", **extract_b),
            make_pos_row(
                "T5",
                "1",
                txn_datetime=march,
                cashier="TEST",
                item_code="ZZ",
                **extract_b,
            ),
            make_pos_row(
                "T6", "1", txn_datetime=march, branch_code="BBB2", **extract_b
            ),
        ],
        "branches": make_feed_records(
            "branches",
            ("AAA1", "Quay, lower level", "Coast", "Own", "2020-01-01", None, "3"),
            ("BBB2", "Halt", "Hills", "Licensed", "2025-03-01", None, "2"),
        ),
        "item_master": make_feed_records(
            "item_master",
            ("PIE", "Pie ", "MAINS", "99.00", "Y"),
            ("PIE", "Pie", "Mains", "115.00", "Y"),
            ("COLA", "Cola", "drinks ", "23.00", "Y"),
        ),
        "item_cost_history": make_feed_records(
            "item_cost_history",
            ("PIE", "2024-01-01", "40"),
            ("PIE", "2025-03-01", "45"),
            ("COLA", "2024-01-01", "8"),
        ),
        "gl_opex_monthly": make_feed_records(
            "gl_opex_monthly",
            ("2025/02", "AAA1", "6000", "50.00"),
            ("2025/02", "AAA1", "6000", "-10.00"),
            ("2025/02", "AAA1", "7000", "5.00"),
            ("2025/03", "AAA1", "6000", "60.00"),
            ("2025/03", "BBB2", "6000", "30.00"),
        ),
        "gl_accounts": make_feed_records(
            "gl_accounts",
            ("6000", "Wages", "Operating expenses"),
            ("7000", "Wear", "Assets"),
        ),
        "budget_wide": [
            {
                "branch": branch,
                "measure": measure,
                "feb_25": february_budget,
                "mar_25": "150",
            }
            for branch, february_budget in (("AAA1", "250"), ("BBB2", None))
            for measure in ("Sales excl VAT", "Gross profit")
        ],
        "finance_control_totals": make_feed_records(
            "finance_control_totals",
            ("FY25", "200.00", "112.00", "72.00"),
            ("FY26 H1", "300.00", "165.00", "75.00"),
        ),
    }


def make_messy_feeds(seed: int = 7) -> Feeds:
    """Generate dirty feeds whose sales end mid-month.

    A small set of round values is used so that ties, zero sums and exact boundary values occur.
    """
    rng = random.Random(seed)
    months = [months_after(date(2024, 2, 1), n) for n in range(32)]
    amounts = ("25", "50.00", "-25.0", "0", "7.13")
    ledger = [
        (
            f"{month:%Y/%m}",
            rng.choice(_BRANCHES),
            rng.choice(_ACCOUNTS),
            rng.choice(amounts),
        )
        for month in months
        for _ in range(12)
    ]
    ledger += [
        ("2024/13", "AAA1", "6000", "5"),
        ("2024/3", "AAA1", "6000", "6"),
        ("2024/04", "-", "6000", "1"),
    ]
    ledger += [
        ("2024/04", "AAA1", " ", "1"),
        ("2024/04", "AAA1", "6000", "1e2"),
        ("2025/06", "IDLE", "6100", "9"),
    ]
    budget_values = ("100", "200.00", "400.5", "0", " ", None, "tbc")
    budget = [
        {"branch": branch, "measure": measure}
        | {
            f"{MONTH_NAMES[month.month - 1]}_{month:%y}": rng.choice(budget_values)
            for month in months
        }
        for branch in ("AAA1", "aaa-1", "BBB2", "SHUT", "NEW", "PLAN", " ", None)
        for measure in rng.sample(
            ("Sales excl VAT", " Gross profit", "gross profit", None), 3
        )
    ]
    return {
        "pos_sales": _make_messy_pos_rows(rng),
        "branches": make_feed_records(
            "branches",
            ("AAA1", 'Quay, "lower"\nlevel', "Coast", "Own", "2020-01-01", None, "3"),
            ("aaa-1", None, "Abbey", "Own", "2020-01-01", None, "3"),
            ("BBB2", " Halt ", " Coast", None, "2024-03-01", "soon", "four"),
            ("BBB2", " Halt ", " Coast", None, "2024-03-01", "soon", "four"),
            ("SHUT", "Søv", "Unknown", "Licensed", "2021-05-05", "2025-10-17", "2"),
            ("LATE", "Mill", "hills", "Own", "2024-03-02", "2026-02-28", "2"),
            ("NEW", "Arcade", None, "Own", "2025-06-15", None, "10000"),
            ("UNDATED", "Cross", "Hills", "Own", "2023-02-30", None, None),
            ("GONE", "Never traded", "Hills", "Own", "2019-01-01", "2024-03-01", "1"),
            (" - ", "No code", None, None, None, None, None),
        ),
        "item_master": make_feed_records(
            "item_master",
            ("PIE", "Pie ", "MAINS", "11.50", "Y"),
            ("pie", "Pie, large", "Sides", "115", "y"),
            ("PIE", "A pie", "Mains", None, None),
            ("COLA", "Cola", " drinks", "23.00", "N"),
            ("COLA", "Cola", " drinks", "23.00", "Y"),
            ("TEA", None, "DRINKS", "free", " "),
            ("FLAN", "Flan", "CRÈME BAR", "46", "Y"),
            ("BUN", "Bun", None, "1", "Y"),
            ("UNSOLD", "Unsold", "éclairs", "1", "N"),
            (" ", "No code", "Mains", "1", "Y"),
        ),
        "item_cost_history": make_feed_records(
            "item_cost_history",
            ("PIE", "2024-01-01", "4"),
            ("PIE", "2025-04-01", "5"),
            (" pie", "2025-04-01", "6.5"),
            ("PIE", "2026-03-01", "7"),
            ("PIE", "2027-06-01", "8"),
            ("COLA", "2024-06-01", "0"),
            ("COLA", "2025-04-01", "0"),
            ("COLA", "2026-04-10", "-1"),
            ("TEA", "2026-05-01", "2.25"),
            ("FLAN", "2023-01-01", "1"),
            ("FLAN", "2023-06-01", "2"),
            ("FLAN", "01/04/2025", "3"),
            ("FLAN", "2025-05-01", "n/a"),
            ("", "2024-01-01", "1"),
        ),
        "gl_opex_monthly": make_feed_records("gl_opex_monthly", *ledger, (None,) * 4),
        "gl_accounts": make_feed_records(
            "gl_accounts",
            ("6000", 'Wages, "crew"', "Operating expenses"),
            ("6000 ", "Wages, old", "Assets"),
            ("6100", None, " Operating expenses "),
            ("0620", "Sundry", "operating expenses"),
            ("7000", "Unallocated", None),
        ),
        "budget_wide": budget,
        "finance_control_totals": make_feed_records(
            "finance_control_totals",
            ("FY24", "1", "1", "1"),
            ("fy25", "20000", "9000.5", "n/a"),
            ("FY26", "99999", "1", "1"),
            ("FY27 H1", None, "1", "1"),
        ),
    }


_EXTRA_COLUMNS = {"pos_sales": LINEAGE_COLUMNS, "budget_wide": ("mar_24",)}
_BRANCHES = (
    "AAA1",
    "AAA1",
    "AAA1",
    "aaa1",
    " AAA-1",
    "BBB2",
    "BBB2",
    "SHUT",
    "LATE",
    "NEW",
    "UNDATED",
    "GHOST",
)
_ACCOUNTS = ("6000", "6000", " 6000", "6100", "0620", "7000", "9999")
_EXTRACT_LOAD_TIMES = {
    "pos_sales_a.csv": datetime(2026, 1, 1),
    "pos_sales_b.csv": datetime(2025, 4, 4, 23, 59),
    "pos_sales_c d+é[1].csv": datetime(2025, 4, 5),
}
# Synthetic test values, deliberately corrupted.
_DIRTY_VALUES = {
    "txn_id": (None, "", "  "),
    "line_no": (None, "x", "1.0", "10000", " 01 ", "-1", "+1", "١"),
    "txn_datetime": (
        None,
        "2025-02-29 10:00:00",
        "13/13/2024 10:00",
        "2025-06-14T12:30:00",
        "2025-06-14 24:00:00",
        "2025-6-14 12:30:00",
        "2025-06-14 12:30",
        "1/1/2000 0:00",
        "2036-01-01 09:00:00",
        " 2025-03-09 02:30:00 ",
        "2025-06-14 12:30:60",
        "2025-06-14 12:30:00\n",
    ),
    "branch_code": (None, " ", "--", "AAA1\t"),
    "cashier": (None, "", "TEST", " TEST ", "test"),
    "item_code": (None, " ", " cola"),
    "qty": (None, "1.5", "0", "-2", " 2", "-", "1\t"),
    "unit_price_incl": (None, "1e2", "11.500", ".5", "0", "-11.5", "11,50"),
    "discount_incl": (None, "", "-0.00", "0", "999.99"),
    "payment_type": (
        None,
        " ",
        'Card, said "no"',
        "two\nlines",
        "back\\slash",
        "#hash",
        "😀",
    ),
    "txn_type": (None, "HOLD", " sale", "void", "REFUND"),
}


def _make_messy_pos_rows(rng: random.Random) -> list[dict]:
    rows = []
    for txn_index in range(900):
        ts = datetime(2024, 2, 20, 8) + timedelta(
            days=rng.randrange(876), minutes=rng.randrange(0, 840, 60)
        )
        txn_type = rng.choice(("SALE",) * 7 + ("REFUND", "VOID"))
        formatted_timestamps = (
            f"{ts}",
            f"{ts:%d/%m/%Y %H:%M}",
            f"{ts.day}/{ts.month}/{ts:%Y %H:%M}",
        )
        txn_fields = {
            "txn_datetime": rng.choice(formatted_timestamps),
            "branch_code": rng.choice(_BRANCHES),
            "cashier": rng.choice(("K1", "K2", "k2", "K3")),
            "source_file": rng.choice(list(_EXTRACT_LOAD_TIMES)),
            "txn_type": txn_type,
        }
        sign = "-" if txn_type == "REFUND" else ""
        # Some transaction IDs are reused across dates and branches.
        for line_no in rng.sample(range(1, 9), rng.randint(1, 4)):
            line_fields = {
                "item_code": rng.choice(
                    ("PIE", "PIE", "COLA", "TEA", "FLAN", "BUN", "ZZ")
                ),
                "qty": sign + rng.choice("112"),
                "unit_price_incl": rng.choice(
                    ("11.50", "115.00", "115", "23.00", "19.99")
                ),
                "discount_incl": sign + rng.choice(("0.00", "0.00", "0.23", "2.30")),
            }
            rows.append(
                make_pos_row(
                    f"T{txn_index % 850}", str(line_no), **txn_fields, **line_fields
                )
            )
    rows += [
        {**row, "source_file": rng.choice(list(_EXTRACT_LOAD_TIMES))}
        for row in rng.sample(rows, 300)
    ]
    for column, values in _DIRTY_VALUES.items():
        for value in values * 4:
            rng.choice(rows)[column] = value
    # Add key skew: a third of all rows are duplicates of one (txn_id, line_no) key.
    rows += [
        make_pos_row("T1", "1", payment_type=rng.choice(("Card", "Cash", None)))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return [
        {**row, "loaded_at": _EXTRACT_LOAD_TIMES[row["source_file"]]} for row in rows
    ]
