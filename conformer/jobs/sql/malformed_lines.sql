-- Rejected data lines of claim and contract files with the reason.
WITH
{{feed_decoding_ctes}}
SELECT FILE_NAME, MODIFIED_AT, LINE_NO, REASON, t AS LINE FROM claim_lines WHERE REASON IS NOT NULL
UNION ALL
SELECT FILE_NAME, MODIFIED_AT, LINE_NO, REASON, t FROM contract_lines WHERE REASON IS NOT NULL
