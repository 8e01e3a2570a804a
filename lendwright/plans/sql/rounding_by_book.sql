-- Per loan book and month, where arrears counted from 32-bit amounts differ from those counted in whole cents.
with books as (
    select 'instalment' as book, snapshot_date, coalesce(columns(['installment_num', 'due_amt', 'overdue_amt']), 0)
    from loaded_ledger
    union all
    select 'annuity', snapshot_date, coalesce(columns(['installment_num', 'due_amt', 'overdue_amt']), 0)
    from annuity_ledger
), counted as (
    select *,
        coalesce(overdue_amt::float::double / nullif(due_amt::float, 0), 0) as ratio,
        coalesce(round_even(100 * overdue_amt, 0) / nullif(round_even(100 * due_amt, 0), 0), 0) as ratio_in_cents,
        ceil(least(greatest(ratio, -10000), 10000))::int as missed,
        ceil(least(greatest(ratio_in_cents, -10000), 10000))::int as missed_in_cents,
        overdue_amt > 0 and snapshot_date - (snapshot_date - to_months(missed))::date >= 30 as late,
        overdue_amt > 0 and snapshot_date - (snapshot_date - to_months(missed_in_cents))::date >= 30 as late_in_cents
    from books
)
select book, snapshot_date,
    count(*) filter (overdue_amt > 0) as rows_in_arrears,
    count(*) filter (overdue_amt > 0 and missed != missed_in_cents) as miscounted_rows,
    count(*) filter (installment_num = 6) as label_rows,
    count(*) filter (installment_num = 6 and late != late_in_cents) as flipped_labels
from counted
group by book, snapshot_date
