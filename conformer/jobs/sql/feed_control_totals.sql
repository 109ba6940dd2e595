-- Per delivery file: rows and amounts received against rows and values kept.
WITH m AS (
    SELECT c.*, coalesce(c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records), false) AS kept,
           {{conformed_value_expr}} AS value
    FROM claim_records c
)
SELECT FEED_FILE, count(*) AS ROWS_IN,
       sum(AMOUNT) FILTER (WHERE NOT isnan(AMOUNT)) AS AMOUNT_IN,
       count(*) FILTER (WHERE kept) AS ROWS_KEPT,
       count(*) - count(*) FILTER (WHERE kept) AS ROWS_DROPPED,
       CAST(sum(value) FILTER (WHERE kept) AS DECIMAL(26, 5)) AS VALUE_KEPT
FROM m
GROUP BY FEED_FILE
