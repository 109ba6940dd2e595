-- Transaction direction of every distinct claim id.
SELECT c.CLAIM_ID, {{direction_expr}} AS TRANSACTION_DIRECTION
FROM (SELECT DISTINCT CLAIM_ID FROM claim_records) c
