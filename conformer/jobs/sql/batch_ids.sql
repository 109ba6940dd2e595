-- Each claim row with the id of the daily batch that loads it.
SELECT CLAIM_ID, timezone('UTC', ARRIVED_AT) AS ARRIVED_AT,
       strftime(date_trunc('day', timezone('UTC', ARRIVED_AT)) + INTERVAL 1 DAY, '%Y%m%d%H%M%S') || '000' AS BATCH_ID
FROM claim_records
