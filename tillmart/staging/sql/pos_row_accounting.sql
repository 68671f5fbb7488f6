select
    source_file,
    count(*) as raw_lines,
    count(*) filter (fate = 'rejected') as rejected_lines,
    count(*) filter (fate = 'duplicate') as duplicate_lines,
    count(*) filter (fate = 'test') as test_lines,
    count(*) filter (fate = 'void') as void_lines,
    count(*) filter (fate = 'sale') as sales_lines
from judged_till_rows
group by source_file
