select
    branch_code, count(distinct last_day(txn_date)) as months_traded,
    min(txn_date) as first_sale, max(txn_date) as last_sale
from typed_till_rows
where branch_code is not null
group by branch_code
