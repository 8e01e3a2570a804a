select day_limit || 'dpd_' || mob || 'mob' as label_def, snapshot_date,
    count(*) as label_rows, count(*) filter (dpd >= day_limit) as bad_rows, bad_rows / label_rows as bad_rate
from (select *, unnest([30, 60, 90]) as day_limit from ledger_arrears where mob in (3, 6, 9))
group by day_limit, mob, snapshot_date
