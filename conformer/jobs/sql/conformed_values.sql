-- Fixed-point value of every distinct amount (NaN one value).
SELECT c.AMOUNT, {{conformed_value_expr}} AS CONFORMED_VALUE
FROM (SELECT DISTINCT AMOUNT FROM claim_records) c
