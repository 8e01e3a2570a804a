select earlier.snapshot_date, earlier.band as from_band, later.band as to_band, count(*) as loans,
    count(*) / sum(count(*)) over (partition by earlier.snapshot_date, earlier.band) as roll_rate
from loan_months as earlier
join loan_months as later
    on earlier.loan_id = later.loan_id and later.snapshot_date = earlier.snapshot_date + to_months(1)
group by earlier.snapshot_date, earlier.band, later.band
