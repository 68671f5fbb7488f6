select * exclude (loaded_at)
from (select reason, unnest(raw) from typed_till_rows where reason is not null)
