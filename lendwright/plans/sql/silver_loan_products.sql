select distinct tenure, loan_amt, due_amt
from ledger_arrears
where due_amt > 0
