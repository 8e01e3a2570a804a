select period_name, snapshot_date, count(*) as row_count, count(label) as labelled_rows,
    count(*) filter (label = 1) as bad_rows, avg(label) as bad_rate
from window_rows
group by period_name, rollup (snapshot_date)
