-- One row per labelled row and numeric feature, nulls included.
with numbers as (
    select row_no, label, period_name, has_clickstream as with_clicks,
        columns(* exclude (
            row_no, customer_id, snapshot_date, loan_id, label, period_name,
            occupation, credit_mix, payment_of_min_amount, spending_behaviour, payments_size
        ))::double
    from labelled_rows
)
select *
from numbers unpivot include nulls (value for feature in (columns(* exclude (row_no, label, period_name, with_clicks))))
