with steps as (
    select 1 as step_no, 'stage' as step, count(*) as found from stage_all_feeds where kind = 'rule' and row_count > 0
    union all select 2, 'model', count(*) from build_star_schema where kind = 'rule' and row_count > 0
    union all select 3, 'check', count(*) from check_counts where bad_rows > 0
    union all values (4, 'export', 0), (5, 'signed_pnl', 0)
),
runs as (
    select *, min(step_no) filter (found > 0 and (policy = 'strict' or step = 'check'))
        over (partition by policy) as stop
    from (select *, unnest(['strict', 'checks_only']) as policy from steps)
)
select
    policy, step_no, step,
    case when step_no = stop then 'failed' when step_no > stop then 'skipped' else 'ok' end as status,
    if(status = 'skipped', null, found) as broken
from runs
