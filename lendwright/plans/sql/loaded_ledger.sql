-- The ledger rows of the load calendar.
select *
from loan_ledger
where day(snapshot_date) = 1 and snapshot_date between date '2023-01-01' and date '2025-11-01'
