with ratios as (
    select *,
        12 * monthly_inhand_salary::double / nullif(annual_income, 0) as months12_to_annual_income_ratio,
        total_emi_per_month::double / nullif(monthly_inhand_salary, 0) as emi_to_salary_ratio,
        outstanding_debt::double / nullif(annual_income, 0) as debt_to_income,
        monthly_inhand_salary::double - total_emi_per_month - amount_invested_monthly as disposable_income
    from silver_financials
)
select * replace (
    coalesce(changed_credit_limit, 0) as changed_credit_limit,
    coalesce(credit_mix, 'Unknown') as credit_mix,
    coalesce(spending_behaviour, 'Unknown') as spending_behaviour,
    coalesce(payments_size, 'Unknown') as payments_size,
    ln(1 + annual_income::double) as annual_income,
    if(monthly_inhand_salary > -1, ln(1 + monthly_inhand_salary::double), null) as monthly_inhand_salary,
    ln(1 + outstanding_debt::double) as outstanding_debt,
    ln(1 + total_emi_per_month::double) as total_emi_per_month,
    ln(1 + amount_invested_monthly::double) as amount_invested_monthly,
    ln(1 + monthly_balance::double) as monthly_balance
)
from ratios
