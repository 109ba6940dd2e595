-- UTC creation time of every distinct creation text.
SELECT c.CREATION_DATE AS CREATION_DATE_TEXT, {{creation_time_expr}} AS CREATION_DATE
FROM (SELECT DISTINCT CREATION_DATE FROM claim_records) c
