with names as (
    select unnest([
        'num_bank_accounts', 'num_credit_card', 'num_of_loan',
        'delay_from_due_date', 'num_of_delayed_payment', 'num_credit_inquiries'
    ]) as column_name
),
fences as (
    select column_name, count(value) as value_count,
        quantile_disc(value, 0.25) as q1, quantile_disc(value, 0.75) as q3,
        q3 + 1.5::double * (q3 - q1) as upper_fence
    from names left join financial_counts using (column_name)
    group by column_name
)
select fences.*, count(*) filter (value > upper_fence) as outliers
from fences left join financial_counts using (column_name)
group by all
