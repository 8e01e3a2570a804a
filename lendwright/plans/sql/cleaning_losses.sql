with raw as (
    select snapshot_date, count(*) as row_count, count(columns(['age', 'ssn', 'occupation']))
    from customer_attributes
    group by snapshot_date
    union all by name
    select snapshot_date, count(*) as row_count, count(columns(* exclude (customer_id, snapshot_date, type_of_loan)))
    from customer_financials
    group by snapshot_date
),
cleaned as (
    select snapshot_date, count(columns(['age', 'ssn', 'occupation']))
    from silver_attributes
    group by snapshot_date
    union all by name
    select snapshot_date, count(columns(* exclude (snapshot_date, payment_of_min_amount))),
        count(credit_history_age_years) as credit_history_age, count(spending_behaviour) as payment_behaviour
    from silver_financials
    group by snapshot_date
)
select column_name, snapshot_date, row_count, row_count - given as raw_nulls, given - kept as rejected
from (unpivot raw on columns(* exclude (snapshot_date, row_count)) into name column_name value given)
join (unpivot cleaned on columns(* exclude snapshot_date) into name column_name value kept)
    using (column_name, snapshot_date)
