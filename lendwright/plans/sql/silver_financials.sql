with fenced as (
    select *,
        (select map(list(column_name), list(upper_fence)) from count_outlier_fences) as fence,
        list_aggregate(loan_types, 'histogram') as held,
        regexp_extract(payment_behaviour, '^([A-Za-z]+)_spent_([A-Za-z]+)_value_payments$', ['spent', 'size']) as habit
    from listed_financials
)
select customer_id, snapshot_date,
    if(annual_income >= 0 and isfinite(annual_income), annual_income, null) as annual_income,
    monthly_inhand_salary,
    if(num_bank_accounts between 0 and fence['num_bank_accounts'], num_bank_accounts, null) as num_bank_accounts,
    if(num_credit_card between 0 and fence['num_credit_card'], num_credit_card, null) as num_credit_card,
    if(interest_rate between 0 and 100, interest_rate, null) as interest_rate,
    if(num_of_loan between 0 and fence['num_of_loan'], num_of_loan, null) as num_of_loan,
    if(delay_from_due_date between 0 and fence['delay_from_due_date'], delay_from_due_date, null)
        as delay_from_due_date,
    if(num_of_delayed_payment between 0 and fence['num_of_delayed_payment'], num_of_delayed_payment, null)
        as num_of_delayed_payment,
    if(isfinite(changed_credit_limit), changed_credit_limit, null) as changed_credit_limit,
    if(num_credit_inquiries between 0 and fence['num_credit_inquiries'], num_credit_inquiries, null)
        as num_credit_inquiries,
    nullif(credit_mix, '_') as credit_mix,
    if(outstanding_debt >= 0 and isfinite(outstanding_debt), outstanding_debt, null) as outstanding_debt,
    if(credit_utilization_ratio >= 0, credit_utilization_ratio, null) as credit_utilization_ratio,
    payment_of_min_amount,
    if(total_emi_per_month >= 0, total_emi_per_month, null) as total_emi_per_month,
    if(amount_invested_monthly >= 0 and isfinite(amount_invested_monthly), amount_invested_monthly, null)
        as amount_invested_monthly,
    if(monthly_balance >= 0 and isfinite(monthly_balance), monthly_balance, null) as monthly_balance,
    round(
        try_cast(regexp_extract(credit_history_age, '([0-9]+)[[:space:]]+Year', 1) as int)
        + try_cast(regexp_extract(credit_history_age, '([0-9]+)[[:space:]]+Month', 1) as int) / 12,
        2
    )::float as credit_history_age_years,
    coalesce(held['Auto Loan'], 0)::int as loan_auto_loan,
    coalesce(held['Credit-Builder Loan'], 0)::int as loan_credit_builder_loan,
    coalesce(held['Debt Consolidation Loan'], 0)::int as loan_debt_consolidation_loan,
    coalesce(held['Home Equity Loan'], 0)::int as loan_home_equity_loan,
    coalesce(held['Mortgage Loan'], 0)::int as loan_mortgage_loan,
    coalesce(held['Not Specified'], 0)::int as loan_not_specified,
    coalesce(held['Payday Loan'], 0)::int as loan_payday_loan,
    coalesce(held['Personal Loan'], 0)::int as loan_personal_loan,
    coalesce(held['Student Loan'], 0)::int as loan_student_loan,
    nullif(habit.spent, '') as spending_behaviour,
    nullif(habit.size, '') as payments_size
from fenced
