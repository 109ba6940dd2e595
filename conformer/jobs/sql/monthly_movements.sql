-- Value of all claims of each direction from month to month: opening, new claims, corrections, closing.
WITH RECURSIVE
{{transaction_version_ctes}},
booked AS (
    SELECT CAST(date_trunc('month', VALID_FROM - INTERVAL 1 DAY) AS DATE) AS MONTH, TRANSACTION_DIRECTION, VERSION,
           coalesce(CONFORMED_VALUE, 0) - coalesce(lag(CONFORMED_VALUE) OVER (PARTITION BY NSE_ID ORDER BY VERSION), 0) AS change
    FROM transaction_versions
),
calendar AS (
    SELECT d.TRANSACTION_DIRECTION, CAST(m.month AS DATE) AS MONTH
    FROM (SELECT DISTINCT TRANSACTION_DIRECTION FROM booked) d,
         (SELECT unnest(generate_series((SELECT min(MONTH) FROM booked), (SELECT max(MONTH) FROM booked), INTERVAL 1 MONTH)) AS month) m
),
cells AS (
    SELECT c.MONTH, c.TRANSACTION_DIRECTION, count(*) FILTER (b.VERSION = 1) AS NEW_CLAIMS,
           coalesce(sum(b.change) FILTER (b.VERSION = 1), 0) AS NEW_VALUE, count(*) FILTER (b.VERSION > 1) AS CORRECTIONS,
           coalesce(sum(b.change) FILTER (b.VERSION > 1 AND b.change > 0), 0) AS INCREASES,
           coalesce(sum(b.change) FILTER (b.VERSION > 1 AND b.change < 0), 0) AS DECREASES, coalesce(sum(b.change), 0) AS moved
    FROM calendar c LEFT JOIN booked b ON b.MONTH = c.MONTH AND b.TRANSACTION_DIRECTION = c.TRANSACTION_DIRECTION
    GROUP BY ALL
),
closed AS (SELECT *, sum(moved) OVER (PARTITION BY TRANSACTION_DIRECTION ORDER BY MONTH) AS closing FROM cells)
SELECT MONTH, TRANSACTION_DIRECTION, CAST(closing - moved AS DECIMAL(26, 5)) AS OPENING, NEW_CLAIMS, CAST(NEW_VALUE AS DECIMAL(26, 5)) AS NEW_VALUE,
       CORRECTIONS, CAST(INCREASES AS DECIMAL(26, 5)) AS INCREASES, CAST(DECREASES AS DECIMAL(26, 5)) AS DECREASES, CAST(closing AS DECIMAL(26, 5)) AS CLOSING
FROM closed
