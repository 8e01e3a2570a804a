with reported as (
    select loan_id, snapshot_date as previous_date,
        lead(snapshot_date) over (partition by loan_id order by snapshot_date) as next_date
    from loaded_ledger
)
select loan_id, unnest(range(previous_date + to_months(1), next_date, to_months(1)))::date as missing_date,
    previous_date, next_date
from reported
