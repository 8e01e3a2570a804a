select distinct loan_id, loan_start_date
from loaded_ledger
