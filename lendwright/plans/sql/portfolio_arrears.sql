with worst as (
    select *
    from ledger_arrears
    qualify row_number() over (
        partition by loan_id, snapshot_date order by overdue_amt desc, balance desc, due_amt desc, tenure desc
    ) = 1
)
select snapshot_date, tenure, count(*) as loans, count(*) filter (dpd >= 30) as late_loans,
    sum(balance::double) as balance_total,
    sum(greatest(overdue_amt, 0)::double) as overdue_total,
    sum(if(dpd >= 30, balance, 0)::double) as late_balance
from worst
group by snapshot_date, rollup (tenure)
