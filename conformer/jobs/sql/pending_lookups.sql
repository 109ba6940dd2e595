-- Distinct kept claim ids without a usable digest, with their latest status and attempts.
WITH
{{reply_outcomes_ctes}},
last_status AS (
    SELECT REQUEST_VALUE, STATUS FROM (
        SELECT REQUEST_VALUE, STATUS,
               row_number() OVER (PARTITION BY REQUEST_VALUE ORDER BY REQUESTED_AT DESC, STATUS DESC NULLS LAST) AS rn
        FROM replies
    ) WHERE rn = 1
)
SELECT i.CLAIM_ID, s.STATUS AS LAST_STATUS, coalesce(n.attempts, 0) AS ATTEMPTS
FROM (SELECT DISTINCT CLAIM_ID FROM claim_records WHERE CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records)) i
LEFT JOIN chosen_digests d ON d.REQUEST_VALUE = i.CLAIM_ID
LEFT JOIN last_status s ON s.REQUEST_VALUE = i.CLAIM_ID
LEFT JOIN reply_counts n ON n.REQUEST_VALUE = i.CLAIM_ID
WHERE d.digest IS NULL
