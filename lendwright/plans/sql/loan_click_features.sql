select loan_id, loan_start_date, loans.customer_id,
    avg(columns('^(fe_[0-9]+)$')) as "\1_mean", count(snapshot_date) as clickstream_days
from dated_loans as loans
left join silver_clickstream as clicks on loans.customer_id = clicks.customer_id and snapshot_date < loan_start_date
group by loan_id, loan_start_date, loans.customer_id
