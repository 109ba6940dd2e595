-- CTEs of the daily batches: batched_claims(claim columns, run_time, batch_id, first_contract).
first_contract AS (
    SELECT CONTRACT_ID, min(timezone('UTC', ARRIVED_AT)) AS first_arrived
    FROM contract_records WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID
),
batched_claims AS (
    SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT),
           date_trunc('day', timezone('UTC', c.ARRIVED_AT)) + INTERVAL 1 DAY AS run_time,
           strftime(date_trunc('day', timezone('UTC', c.ARRIVED_AT)) + INTERVAL 1 DAY, '%Y%m%d%H%M%S') || '000' AS batch_id,
           f.first_arrived AS first_contract
    FROM claim_records c LEFT JOIN first_contract f ON f.CONTRACT_ID = c.CONTRAT_ID
)
