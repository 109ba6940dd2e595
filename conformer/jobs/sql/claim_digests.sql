-- Each distinct claim id with the digest its recorded replies give, and the lookup outcome.
WITH
{{reply_outcomes_ctes}}
SELECT i.CLAIM_ID, d.digest AS NSE_ID,
       CASE WHEN d.digest IS NOT NULL THEN 'ok' WHEN n.attempts IS NOT NULL THEN 'failed' ELSE 'not_requested' END AS LOOKUP_STATUS,
       coalesce(n.attempts, 0) AS ATTEMPTS
FROM (SELECT DISTINCT CLAIM_ID FROM claim_records) i
LEFT JOIN chosen_digests d ON d.REQUEST_VALUE = i.CLAIM_ID
LEFT JOIN reply_counts n ON n.REQUEST_VALUE = i.CLAIM_ID
