-- Contract file data lines decoded through both CSV layers.
WITH
{{feed_decoding_ctes}}
SELECT FILE_NAME, MODIFIED_AT, LINE_NO,
       nullif(inner_f[1], '') AS SOURCE_SYSTEM, CAST(inner_f[2] AS BIGINT) AS CONTRACT_ID,
       nullif(inner_f[3], '') AS CONTRACT_TYPE, nullif(inner_f[4], '') AS INSURED_PERIOD_FROM,
       nullif(inner_f[5], '') AS INSURED_PERIOD_TO, nullif(inner_f[6], '') AS CREATION_DATE
FROM contract_lines
WHERE REASON IS NULL
