with traded as (
    select branch_code, week_start, {cents:sum(net_incl)} as sales from calendar_lines group by all
),
spine as (
    select branch_code, unnest(generate_series(min(week_start), max(week_start), interval 7 day))::date as week_start
    from traded
    group by branch_code
),
weeks as (
    select branch_code, week_start, coalesce(sales, 0) as sales
        from spine left join traded using (branch_code, week_start)
),
tested as (
    select own.*, list(earlier.sales order by earlier.sales) as history
    from weeks own
    join weeks earlier
        on earlier.branch_code = own.branch_code
            and earlier.week_start between own.week_start - 56 and own.week_start - 7
    where own.week_start + 6 <= (select last_day from last_sale)
    group by all
    having count(*) = 8
)
select
    branch_code, week_start, sales,
    (history[4] + history[5])::double / 2 as usual_sales,
    case
        when sales < 0.125 * (history[4] + history[5]) then 'low'
        when sales > 1.5 * (history[4] + history[5]) then 'high'
    end as direction
from tested
where usual_sales > 0 and direction is not null
