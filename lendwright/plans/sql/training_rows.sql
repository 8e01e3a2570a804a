select columns(lambda name: name = 'loan_id' or not starts_with(name, 'loan_'))
from window_rows
