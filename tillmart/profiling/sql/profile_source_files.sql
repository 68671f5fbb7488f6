with judged as (
    select
        source_file, txn_ts, txn_date,
        raw.txn_datetime like '%/%' as is_day_first,
        raw.txn_id is not null and raw.line_no is not null and count(*) over line > 1 as is_repeated,
        is_repeated and min(source_file) over line < max(source_file) over line as is_cross_file
    from typed_till_rows
    window line as (partition by raw.txn_id, raw.line_no)
)
select
    source_file,
    count(*) as line_count,
    count(txn_ts) filter (is_day_first) as day_first_lines,
    count(txn_ts) filter (not is_day_first) as iso_lines,
    count(*) - count(txn_ts) as unreadable_lines,
    min(txn_ts) as first_sale,
    max(txn_ts) as last_sale,
    count(*) filter (is_repeated) as repeated_lines,
    count(*) filter (is_cross_file) as cross_file_lines,
    min(txn_date) filter (is_repeated) as first_repeated_day,
    max(txn_date) filter (is_repeated) as last_repeated_day
from judged
group by source_file
