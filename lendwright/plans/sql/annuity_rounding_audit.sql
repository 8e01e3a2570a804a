select * exclude (book)
from rounding_by_book
where book = 'annuity'
