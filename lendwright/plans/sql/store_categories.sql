-- One row per store row and categorical feature, nulls included.
select row_no, snapshot_date, feature, category
from numbered_store unpivot include nulls (
    category for feature in (occupation, credit_mix, payment_of_min_amount, spending_behaviour, payments_size)
)
