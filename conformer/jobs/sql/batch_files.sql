-- Per batch and delivery file: rows read and rows written.
WITH
{{batch_ctes}}
SELECT batch_id AS BATCH_ID, FEED_FILE, count(*) AS ROWS_READ,
       count(*) FILTER (WHERE first_contract < run_time) AS ROWS_WRITTEN,
       min(ARRIVED_AT) AS FIRST_ARRIVED_AT, max(ARRIVED_AT) AS LAST_ARRIVED_AT
FROM batched_claims
GROUP BY batch_id, FEED_FILE
