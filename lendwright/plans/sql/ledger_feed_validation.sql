with lines as (
    select line_id, file_name, list_transform(string_split(line_text, ','), lambda field: nullif(field, '')) as fields
    from ledger_feed
    where line_text not in (
        '',
        'loan_id,customer_id,loan_start_date,tenure,installment_num,'
            || 'loan_amt,due_amt,paid_amt,overdue_amt,balance,snapshot_date'
    )
),
judged as (
    select *,
        case
            when len(fields) != 11 then 'bad_shape'
            when list_contains(list_transform(fields, lambda field, place: case
                when field is null or place <= 2 then true
                when place in (3, 11) then regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    and coalesce(year(try_cast(field as date)) between 1900 and 2200, false)
                when place in (4, 5) then regexp_full_match(field, '-?[0-9]+') and try_cast(field as int) is not null
                else regexp_full_match(field, '-?[0-9]{1,15}(\.[0-9]+)?')
            end), false) then 'bad_value'
            when fields[1] is null or fields[2] is null or fields[11] is null then 'missing_key'
            else 'ok'
        end as line_status
    from lines
)
select line_id, file_name, line_status,
    kept[1] as loan_id, kept[2] as customer_id, kept[3]::date as loan_start_date,
    kept[4]::int as tenure, kept[5]::int as installment_num,
    kept[6]::double as loan_amt, kept[7]::double as due_amt, kept[8]::double as paid_amt,
    kept[9]::double as overdue_amt, kept[10]::double as balance, kept[11]::date as snapshot_date
from (select *, if(line_status = 'ok', fields, null) as kept from judged)
