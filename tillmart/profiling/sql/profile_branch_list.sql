select b.*, coalesce(line_count, 0) as line_count, coalesce(spelling_count, 0) as spelling_count
from branches b
left join (
    select branch_code as clean_code, count(*) as line_count, count(distinct raw.branch_code) as spelling_count
    from typed_till_rows
    group by clean_code
) on clean_code = {branch:b.branch_code}
