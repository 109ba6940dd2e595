-- Integer source-system id of every distinct claim id.
SELECT c.CLAIM_ID, {{source_system_id_expr}} AS SOURCE_SYSTEM_ID
FROM (SELECT DISTINCT CLAIM_ID FROM claim_records) c
