select customer_id, avg(columns('^(fe_[0-9]+)$')) as "\1_mean", count(*) as clickstream_days
from silver_clickstream
join (select customer_id, min(loan_start_date) as first_start from dated_loans group by all) using (customer_id)
where snapshot_date < first_start
group by customer_id
