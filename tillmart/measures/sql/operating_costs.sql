-- The ledger rows within the calendar that count towards EBITDA.
select fact_opex.*, account_name, {fiscal_year:month_start} as fiscal_year
from fact_opex join dim_account using (account_code)
where is_in_ebitda and {in_calendar:month_start}
