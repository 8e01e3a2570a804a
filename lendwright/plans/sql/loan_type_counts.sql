select *, count(*) as mentions
from (select customer_id, snapshot_date, unnest(loan_types) as loan_type from listed_financials)
group by all
