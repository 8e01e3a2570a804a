select loan_type,
    (row_number() over (order by loan_type))::int as type_no,
    'Loan_' || regexp_replace(loan_type, '[ -]', '_', 'g') as column_name,
    sum(mentions)::bigint as mentions,
    count(distinct customer_id) as customers
from loan_type_counts
group by loan_type
