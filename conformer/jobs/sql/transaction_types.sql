-- Transaction type label of every claim row.
SELECT c.CLAIM_ID, c.CLAIM_TYPE, {{transaction_type_expr}} AS TRANSACTION_TYPE FROM claim_records c
