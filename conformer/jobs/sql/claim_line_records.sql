-- Claim file data lines: typed values when valid, the text as CORRUPT_LINE when not.
WITH
{{feed_decoding_ctes}}
SELECT FILE_NAME, MODIFIED_AT, LINE_NO,
       CASE WHEN REASON IS NULL THEN v1 END AS SOURCE_SYSTEM,
       CASE WHEN REASON IS NULL THEN v2 END AS CLAIM_ID,
       CASE WHEN REASON IS NULL THEN v3 END AS CONTRACT_SOURCE_SYSTEM,
       CASE WHEN REASON IS NULL THEN CAST(v4 AS BIGINT) END AS CONTRAT_ID,
       CASE WHEN REASON IS NULL THEN CAST(v5 AS INTEGER) END AS CLAIM_TYPE,
       CASE WHEN REASON IS NULL THEN v6 END AS DATE_OF_LOSS,
       CASE WHEN REASON IS NULL THEN CAST(v7 AS DOUBLE) END AS AMOUNT,
       CASE WHEN REASON IS NULL THEN v8 END AS CREATION_DATE,
       CASE WHEN REASON IS NOT NULL THEN t END AS CORRUPT_LINE
FROM claim_lines
