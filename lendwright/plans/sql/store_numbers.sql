-- One row per store row and numeric feature, nulls included.
with numbers as (
    select row_no, snapshot_date,
        columns(* exclude (
            row_no, customer_id, snapshot_date,
            occupation, credit_mix, payment_of_min_amount, spending_behaviour, payments_size
        ))::double
    from numbered_store
)
select *, not starts_with(feature, 'snapshot_') as is_stored
from numbers unpivot include nulls (value for feature in (columns(* exclude (row_no, snapshot_date))))
