-- The typed ledger with all its columns and its arrears.
with typed as (
    select loan_id, customer_id, loan_start_date, snapshot_date,
        coalesce(columns(['tenure', 'installment_num']), 0),
        coalesce(columns('_amt$|^balance$'), 0)::float
    from loaded_ledger
)
select *,
    installment_num as mob,
    if(due_amt = 0, 0, ceil(least(greatest(overdue_amt::double / due_amt, -10000), 10000)))::int
        as installments_missed,
    if(installments_missed > 0, snapshot_date - to_months(installments_missed), null)::date as first_missed_date,
    if(overdue_amt > 0, snapshot_date - first_missed_date, 0)::int as dpd
from typed
