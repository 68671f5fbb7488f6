with years as (
    select fiscal_year, branch_code, sum(sales) as net, sum(gp) as gp, sum(opex) as opex, sum(budget_sales) as budget
    from branch_months
    group by all
),
shares as (
    select
        fiscal_year, sum(gp) / sum(net) as margin, sum(opex) / sum(net) as cost_share,
        (10000 * sum(gp - opex))::hugeint as all_ebitda, (10000 * sum(net))::hugeint as all_net
    from years
    group by fiscal_year
    having sum(net) > 0
)
select
    fiscal_year, branch_code,
    {cents:net} as sales,
    {cents:gp - opex} as ebitda,
    coalesce(margin * {exact:net - budget}, 0) as sales_effect,
    {exact:gp - margin * net} as margin_effect,
    {exact:cost_share * net - opex} as cost_effect,
    case round(least(sales_effect, margin_effect, cost_effect), 7)
        when round(sales_effect, 7) then 'sales'
        when round(margin_effect, 7) then 'margin'
        else 'costs'
    end as driver
from years join shares using (fiscal_year)
where net > 0 and (10000 * (gp - opex))::hugeint * all_net < all_ebitda * (10000 * net)::hugeint
