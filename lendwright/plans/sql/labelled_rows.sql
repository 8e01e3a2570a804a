-- The training rows that have a label, numbered so that repeated rows can be told apart.
select row_number() over () as row_no, *
from window_rows
where label is not null
