-- The parsed financials with each row's list of loan types.
select *,
    list_transform(
        string_split(regexp_replace(type_of_loan, ',[[:space:]]+and[[:space:]]+', ', ', 'g'), ', '),
        lambda piece: regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g')
    ) as loan_types
from parsed_financials
