with old_labels as (
    select loan_id, max(label) as old_label from gold_label_store group by loan_id
),
corrected as (
    select loan_id, snapshot_date, overdue_amt::float as overdue,
        if(due_amt::float > 0 and overdue > 0, ceil(least(overdue::double / due_amt::float, 10000)), 0)::int as missed
    from ledger_upsert
    where installment_num = 6
),
new_labels as (
    select loan_id, max(snapshot_date - (snapshot_date - to_months(missed))::date >= 30)::int as new_label
    from corrected
    group by loan_id
)
select *,
    case when old_label is null then 'added' when new_label is null then 'removed' else 'flipped' end as change_kind
from old_labels full join new_labels using (loan_id)
where old_label is distinct from new_label
