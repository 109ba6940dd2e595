-- Business date of every distinct date-of-loss text.
SELECT c.DATE_OF_LOSS, {{business_date_expr}} AS BUSINESS_DATE
FROM (SELECT DISTINCT DATE_OF_LOSS FROM claim_records) c
