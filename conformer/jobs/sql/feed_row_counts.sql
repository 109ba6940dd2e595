-- Rows of each feed table.
SELECT 'claim_records' AS TABLE_NAME, count(*) AS ROW_COUNT FROM claim_records
UNION ALL SELECT 'contract_records', count(*) FROM contract_records
UNION ALL SELECT 'feed_lines', count(*) FROM feed_lines
UNION ALL SELECT 'lookup_replies', count(*) FROM lookup_replies
