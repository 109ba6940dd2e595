-- Claims of each loss year as they stood at each year's end.
WITH RECURSIVE
{{transaction_version_ctes}},
year_ends AS (
    SELECT y AS year, make_timestamp(y + 1, 1, 1, 0, 0, 0.0) AS midnight
    FROM range(1900, 1 + (SELECT max(year(timezone('UTC', ARRIVED_AT))) FROM
        (SELECT ARRIVED_AT FROM claim_records UNION ALL SELECT ARRIVED_AT FROM contract_records))) r(y)
),
cells AS (
    SELECT year(v.BUSINESS_DATE) AS LOSS_YEAR, y.year - year(v.BUSINESS_DATE) AS DEV_YEAR,
           count(DISTINCT v.NSE_ID) AS CLAIMS, CAST(coalesce(sum(v.CONFORMED_VALUE), 0) AS DECIMAL(26, 5)) AS INCURRED
    FROM transaction_versions v
    JOIN year_ends y ON v.VALID_FROM <= y.midnight AND (v.VALID_TO IS NULL OR v.VALID_TO > y.midnight)
    WHERE y.year >= year(v.BUSINESS_DATE)
    GROUP BY 1, 2
)
SELECT c.*, CASE WHEN b.INCURRED <> 0 THEN CAST(c.INCURRED AS DOUBLE) / CAST(b.INCURRED AS DOUBLE) END AS DEV_FACTOR
FROM cells c LEFT JOIN cells b ON b.LOSS_YEAR = c.LOSS_YEAR AND b.DEV_YEAR = c.DEV_YEAR - 1
