-- Every raw till row, typed, with the reason for which it is rejected, if any.
with typed as (
    select
        p as raw,
        {text:txn_id} as txn_id,
        {integer:line_no} as line_no,
        case
            when regexp_full_match(txn_datetime, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} *')
                then try_strptime(trim(txn_datetime), '%Y-%m-%d %H:%M:%S')
            when regexp_full_match(txn_datetime, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2} *')
                then try_strptime(trim(txn_datetime), '%d/%m/%Y %H:%M')
        end as txn_ts,
        {branch:branch_code} as branch_code,
        {text:cashier} as cashier,
        {code:item_code} as item_code,
        {text:payment_type} as payment_type,
        {code:txn_type} as txn_type,
        {integer:qty} as qty,
        {amount:unit_price_incl} as unit_price_incl,
        {amount:discount_incl} as discount_incl,
        source_file,
        loaded_at
    from pos_sales p
)
select
    *,
    txn_ts::date as txn_date,
    qty * unit_price_incl::decimal(24, 2) as gross_incl,
    gross_incl - discount_incl as net_incl,
    case
        when txn_id is null or line_no is null then 'bad_key'
        when txn_ts is null then 'bad_time'
        when branch_code is null or cashier is null or item_code is null then 'blank_code'
        when net_incl is null then 'bad_number'
        when coalesce(txn_type, '') not in ('SALE', 'REFUND', 'VOID') then 'bad_type'
    end as reason
from typed
