-- One row per labelled row and categorical feature, nulls included.
select row_no, label, period_name, feature, category
from labelled_rows unpivot include nulls (
    category for feature in (occupation, credit_mix, payment_of_min_amount, spending_behaviour, payments_size)
)
