-- The loans that have a start date, with the customer whom their id names.
select *, regexp_replace(loan_id, '(?s)_[0-9]{4}_[0-9]{2}_[0-9]{2}.*', '') as customer_id
from silver_loan_dimension
where loan_start_date is not null
