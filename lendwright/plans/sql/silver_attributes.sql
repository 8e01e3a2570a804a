with parsed as (
    select *, try_cast(regexp_extract(age, '^ *([+-]?[0-9]+)(\.[0-9]*)? *_?$', 1) as int) as years
    from customer_attributes
)
select customer_id, full_name,
    if(years between 1 and 120, years, null) as age,
    if(regexp_full_match(ssn, '[0-9]{3}-[0-9]{2}-[0-9]{4}'), ssn, null) as ssn,
    nullif(occupation, '_______') as occupation,
    snapshot_date
from parsed
