-- The financials with their numbers typed but not yet checked.
select * exclude (
        num_of_loan, num_of_delayed_payment, annual_income, changed_credit_limit, outstanding_debt,
        amount_invested_monthly, monthly_balance,
        monthly_inhand_salary, interest_rate, credit_utilization_ratio, total_emi_per_month
    ),
    try_cast(regexp_extract(columns('^num_of_'), '^_* *([+-]?[0-9]+)(\.[0-9]*)? *_*$', 1) as int),
    try_cast(regexp_extract(
        columns('annual_income|changed_credit_limit|outstanding_debt|amount_invested_monthly|monthly_balance'),
        '^_* *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *_*$',
        1
    ) as float),
    columns('monthly_inhand_salary|interest_rate|credit_utilization_ratio|total_emi_per_month')::float
from customer_financials
