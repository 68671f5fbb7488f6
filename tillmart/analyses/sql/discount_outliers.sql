select
    fiscal_year, branch_code,
    {cents:gross} as gross_sales,
    {cents:given} as discount,
    {percent:given; gross} as discount_pct,
    {percent:sum(given) over peers; sum(gross) over peers} as others_discount_pct,
    {exact:given} - {exact:gross} * others_discount_pct / 100 as margin_cost,
    gross > 0 and given > 0.02 * gross as is_outlier
from (
    select fiscal_year, branch_code, sum(gross_incl) as gross, sum(discount_incl) as given
    from calendar_lines
    group by all
)
window peers as (partition by fiscal_year rows between unbounded preceding and unbounded following exclude current row)
