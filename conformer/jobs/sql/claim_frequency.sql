-- Claims and insured days of each year and contract type.
WITH RECURSIVE
{{transaction_version_ctes}},
latest AS (
    SELECT c.*, row_number() OVER (
               PARTITION BY c.CONTRACT_ID
               ORDER BY ({{creation_time_expr}}) DESC NULLS LAST, c.ARRIVED_AT DESC, c.FEED_FILE DESC, c.CONTRACT_TYPE DESC NULLS LAST,
                        c.INSURED_PERIOD_FROM DESC NULLS LAST, c.INSURED_PERIOD_TO DESC NULLS LAST) AS place
    FROM contract_records c WHERE c.CONTRACT_ID IS NOT NULL
),
dated AS (
    SELECT CONTRACT_ID, coalesce(nullif(translate(trim(CONTRACT_TYPE, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), 'unknown') AS kind,
           CASE WHEN regexp_matches(INSURED_PERIOD_FROM, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
                THEN CAST(try_strptime(INSURED_PERIOD_FROM, '%d.%m.%Y') AS DATE) END AS starts,
           CASE WHEN regexp_matches(INSURED_PERIOD_TO, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
                THEN CAST(try_strptime(INSURED_PERIOD_TO, '%d.%m.%Y') AS DATE) END AS stated_end
    FROM latest WHERE place = 1
),
periods AS (
    SELECT *, least(stated_end, (SELECT CAST(max(timezone('UTC', ARRIVED_AT)) AS DATE) FROM
        (SELECT ARRIVED_AT FROM claim_records UNION ALL SELECT ARRIVED_AT FROM contract_records))) AS ends
    FROM dated WHERE starts IS NOT NULL AND stated_end IS NOT NULL
),
exposure AS (
    SELECT y.year, p.kind, sum(least(p.ends, make_date(y.year, 12, 31)) - greatest(p.starts, make_date(y.year, 1, 1)) + 1) AS days
    FROM periods p JOIN (SELECT CAST(range AS INTEGER) AS year FROM range(1, 10000)) y ON y.year BETWEEN year(p.starts) AND year(p.ends)
    WHERE p.starts <= p.ends GROUP BY ALL
),
hits AS (
    SELECT year(v.BUSINESS_DATE) AS year, p.kind, count(*) AS claims, sum(v.CONFORMED_VALUE) AS incurred
    FROM transaction_versions v JOIN periods p ON p.CONTRACT_ID = v.CONTRACT_SOURCE_SYSTEM_ID AND v.BUSINESS_DATE BETWEEN p.starts AND p.ends
    WHERE v.VALID_TO IS NULL GROUP BY ALL
)
SELECT e.year AS YEAR, e.kind AS CONTRACT_TYPE, CAST(e.days AS BIGINT) AS INSURED_DAYS, coalesce(h.claims, 0) AS CLAIMS,
       CAST(coalesce(h.incurred, 0) AS DECIMAL(26, 5)) AS INCURRED, CAST(365 * coalesce(h.claims, 0) AS DOUBLE) / CAST(e.days AS DOUBLE) AS FREQUENCY
FROM exposure e LEFT JOIN hits h ON h.year = e.year AND h.kind = e.kind
