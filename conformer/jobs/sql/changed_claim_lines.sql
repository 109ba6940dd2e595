-- Valid claim lines of files whose newest version is later than 2022-01-01 00:00 UTC (newest version only).
WITH
{{feed_decoding_ctes}},
newest AS (
    SELECT FILE_NAME, max(timezone('UTC', MODIFIED_AT)) AS MODIFIED_AT FROM feed_lines
    WHERE starts_with(FILE_NAME, 'claim_') GROUP BY FILE_NAME
)
SELECT l.FILE_NAME, l.MODIFIED_AT, l.LINE_NO, l.v1 AS SOURCE_SYSTEM, l.v2 AS CLAIM_ID, l.v3 AS CONTRACT_SOURCE_SYSTEM,
       CAST(l.v4 AS BIGINT) AS CONTRAT_ID, CAST(l.v5 AS INTEGER) AS CLAIM_TYPE, l.v6 AS DATE_OF_LOSS,
       CAST(l.v7 AS DOUBLE) AS AMOUNT, l.v8 AS CREATION_DATE
FROM claim_lines l JOIN newest n ON n.FILE_NAME = l.FILE_NAME AND n.MODIFIED_AT = l.MODIFIED_AT
WHERE l.REASON IS NULL AND n.MODIFIED_AT > TIMESTAMP '2022-01-01 00:00:00'
