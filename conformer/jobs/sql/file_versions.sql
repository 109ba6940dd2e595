-- One row per delivered file version describing its form and contents.
WITH
{{feed_decoding_ctes}},
rejected AS (
    SELECT FILE_NAME, MODIFIED_AT, count(*) AS n FROM (
        SELECT FILE_NAME, MODIFIED_AT FROM claim_lines WHERE REASON IS NOT NULL
        UNION ALL SELECT FILE_NAME, MODIFIED_AT FROM contract_lines WHERE REASON IS NOT NULL
    ) GROUP BY FILE_NAME, MODIFIED_AT
),
headers AS (
    SELECT FILE_NAME, MODIFIED_AT, LINE, f,
           list_transform(regexp_extract_all(',' || f[1], ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1), lambda x:
               CASE WHEN starts_with(x, '"')
                    THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                         || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                    ELSE x END) AS inner_f
    FROM (
        SELECT *, list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1), lambda x:
                   CASE WHEN starts_with(x, '"')
                        THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                             || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                        ELSE x END) AS f
        FROM texts WHERE LINE_NO = 1
    )
),
per_version AS (
    SELECT FILE_NAME, MODIFIED_AT, count(*) AS LINES,
           count(*) FILTER (WHERE LINE_NO > 1 AND t <> '') AS DATA_LINES,
           count(*) FILTER (WHERE NOT ends_with(LINE, chr(13)) AND LINE_NO <> (SELECT max(LINE_NO) FROM texts x
                                                                               WHERE x.FILE_NAME = texts.FILE_NAME
                                                                                 AND x.MODIFIED_AT = texts.MODIFIED_AT)) AS bad_ends
    FROM texts GROUP BY FILE_NAME, MODIFIED_AT
)
SELECT p.FILE_NAME, p.MODIFIED_AT,
       CASE WHEN starts_with(p.FILE_NAME, 'claim_') THEN 'claim' WHEN starts_with(p.FILE_NAME, 'contract_') THEN 'contract' ELSE 'other' END AS KIND,
       coalesce(starts_with(h.LINE, chr(65279)), false) AS HAS_BOM,
       p.bad_ends = 0 AS CRLF,
       coalesce(CASE WHEN starts_with(p.FILE_NAME, 'claim_')
                     THEN h.f = ['SOURCE_SYSTEM', 'CLAIM_ID', 'CONTRACT_SOURCE_SYSTEM', 'CONTRAT_ID', 'CLAIM_TYPE', 'DATE_OF_LOSS', 'AMOUNT', 'CREATION_DATE']
                     WHEN starts_with(p.FILE_NAME, 'contract_')
                     THEN len(h.f) = 1 AND h.inner_f = ['SOURCE_SYSTEM', 'CONTRACT_ID', 'CONTRACT_TYPE', 'INSURED_PERIOD_FROM', 'INSURED_PERIOD_TO', 'CREATION_DATE']
                     ELSE false END, false) AS HEADER_OK,
       p.LINES, p.DATA_LINES, coalesce(r.n, 0) AS REJECTED,
       p.MODIFIED_AT = (SELECT max(timezone('UTC', MODIFIED_AT)) FROM feed_lines l WHERE l.FILE_NAME = p.FILE_NAME) AS IS_LATEST
FROM per_version p
LEFT JOIN headers h ON h.FILE_NAME = p.FILE_NAME AND h.MODIFIED_AT = p.MODIFIED_AT
LEFT JOIN rejected r ON r.FILE_NAME = p.FILE_NAME AND r.MODIFIED_AT = p.MODIFIED_AT
