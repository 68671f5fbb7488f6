select item_code, unit_price_incl, count(*) as line_count, min(txn_date) as first_seen, max(txn_date) as last_seen
from typed_till_rows
where item_code is not null and unit_price_incl is not null and trim(raw.cashier, ' ') <> 'TEST'
group by item_code, unit_price_incl
