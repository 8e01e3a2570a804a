select customer_id, avg(columns('^(fe_[0-9]+)$')) as "\1_mean", count(*) as clickstream_days
from silver_clickstream join dated_loans using (customer_id)
where snapshot_date < loan_start_date
group by customer_id
