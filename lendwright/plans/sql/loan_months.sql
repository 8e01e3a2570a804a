-- Each loan's worst state in each month in which it was reported.
select loan_id, snapshot_date, max(dpd) as dpd, bool_or(overdue_amt > 0) as behind,
    least(coalesce(max(dpd), 0) // 30, 3) as band
from ledger_arrears
group by loan_id, snapshot_date
