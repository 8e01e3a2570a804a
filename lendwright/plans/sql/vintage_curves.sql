with loans as (
    select loan_id, date_trunc('month', min(loan_start_date))::date as vintage,
        min(mob) filter (dpd >= 30) as first_bad_mob
    from ledger_arrears
    group by loan_id
),
ages as (
    select vintage, mob, count(distinct loan_id) as seen_loans, count(distinct loan_id) filter (dpd >= 30) as bad_loans
    from ledger_arrears join loans using (loan_id)
    group by vintage, mob
)
select vintage, mob, count(*) as vintage_loans, seen_loans, bad_loans,
    count(*) filter (first_bad_mob <= mob) as ever_bad_loans, ever_bad_loans / vintage_loans as ever_bad_rate
from ages join loans using (vintage)
group by vintage, mob, seen_loans, bad_loans
