select loan_id, customer_id, installment_num, paid_amt, overdue_amt, balance, snapshot_date,
    mob, installments_missed, first_missed_date, dpd
from ledger_arrears
