select loan_id, snapshot_date as last_date, overdue_amt, balance, dpd,
    max(dpd) over loan as worst_dpd,
    min(snapshot_date) filter (dpd >= 30) over loan as first_late_date,
    (count(distinct snapshot_date) over loan)::int as months_seen
from silver_ledger
window loan as (partition by loan_id)
qualify row_number() over (
    partition by loan_id order by snapshot_date desc, overdue_amt desc, balance desc, dpd desc nulls last
) = 1
