select max(txn_date) as last_day from stg_sales where {in_calendar:txn_date}
