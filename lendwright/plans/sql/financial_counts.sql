-- The non-negative values of the six count columns.
select *
from (unpivot (select columns('^num_|^delay_') from parsed_financials) on columns(*) into name column_name value value)
where value >= 0
