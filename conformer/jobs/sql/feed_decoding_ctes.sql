-- CTEs decoding the feed_lines table:
--   texts(FILE_NAME, MODIFIED_AT, LINE_NO, LINE, t): lines without byte-order mark and one trailing CR;
--   claim_lines / contract_lines: data lines of claim and contract files with decoded fields and REASON.
texts AS (
    SELECT FILE_NAME, timezone('UTC', MODIFIED_AT) AS MODIFIED_AT, LINE_NO, LINE,
           CASE WHEN ends_with(b, chr(13)) THEN left(b, length(b) - 1) ELSE b END AS t
    FROM (SELECT *, CASE WHEN starts_with(LINE, chr(65279)) THEN substring(LINE, 2) ELSE LINE END AS b FROM feed_lines)
),
decoded AS (
    SELECT *, list_transform(regexp_extract_all(',' || t, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1), lambda x:
               CASE WHEN starts_with(x, '"')
                    THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                         || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                    ELSE x END) AS f
    FROM texts
    WHERE LINE_NO > 1 AND t <> ''
),
claim_fields AS (
    SELECT FILE_NAME, MODIFIED_AT, LINE_NO, t, len(f) AS n,
           nullif(f[1], '') AS v1, nullif(f[2], '') AS v2, nullif(f[3], '') AS v3, nullif(f[4], '') AS v4,
           nullif(f[5], '') AS v5, nullif(f[6], '') AS v6, nullif(f[7], '') AS v7, nullif(f[8], '') AS v8
    FROM decoded WHERE starts_with(FILE_NAME, 'claim_')
),
claim_lines AS (
    SELECT *,
           CASE WHEN n <> 8 THEN 'fields'
                WHEN (v4 IS NOT NULL AND NOT (regexp_matches(v4, '^[+-]?[0-9]+$') AND TRY_CAST(v4 AS BIGINT) IS NOT NULL))
                  OR (v5 IS NOT NULL AND NOT (regexp_matches(v5, '^[+-]?[0-9]+$') AND TRY_CAST(v5 AS INTEGER) IS NOT NULL))
                  OR (v7 IS NOT NULL AND v7 <> 'NaN' AND NOT regexp_matches(v7, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'))
                THEN 'type' END AS REASON
    FROM claim_fields
),
contract_fields AS (
    SELECT FILE_NAME, MODIFIED_AT, LINE_NO, t, len(f) AS n_outer, inner_f, len(inner_f) AS n_inner
    FROM (
        SELECT *, list_transform(regexp_extract_all(',' || f[1], ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1), lambda x:
                   CASE WHEN starts_with(x, '"')
                        THEN replace(regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                             || regexp_extract(x, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2)
                        ELSE x END) AS inner_f
        FROM decoded WHERE starts_with(FILE_NAME, 'contract_')
    )
),
contract_lines AS (
    SELECT *,
           CASE WHEN n_outer <> 1 OR n_inner <> 6 THEN 'fields'
                WHEN NOT coalesce(regexp_matches(inner_f[2], '^[+-]?[0-9]+$') AND TRY_CAST(inner_f[2] AS BIGINT) IS NOT NULL, false)
                THEN 'type' END AS REASON
    FROM contract_fields
)
