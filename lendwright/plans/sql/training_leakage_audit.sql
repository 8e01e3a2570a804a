select period_name,
    coalesce(['before_start', 'at_start', 'after_start'][sign(snapshot_date - first_start) + 2], 'unknown') as timing,
    count(*) as row_count, count(distinct loan_id) as loans, avg(label) as bad_rate
from labelled_rows
join (select loan_id, min(loan_start_date) as first_start from silver_loan_dimension group by all) using (loan_id)
group by all
