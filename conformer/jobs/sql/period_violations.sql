-- Claim rows whose date of loss lies outside the insured span of their contract id
-- (earliest first day to latest last day over the latest version of each contract key).
WITH latest AS (
    SELECT * FROM (
        SELECT c.*,
               row_number() OVER (PARTITION BY c.SOURCE_SYSTEM, c.CONTRACT_ID
                                  ORDER BY ({{creation_time_expr}}) DESC NULLS LAST, c.ARRIVED_AT DESC, c.FEED_FILE DESC,
                                           c.SOURCE_SYSTEM DESC NULLS LAST, c.CONTRACT_ID DESC NULLS LAST,
                                           c.CONTRACT_TYPE DESC NULLS LAST, c.INSURED_PERIOD_FROM DESC NULLS LAST,
                                           c.INSURED_PERIOD_TO DESC NULLS LAST, c.CREATION_DATE DESC NULLS LAST,
                                           c.FEED_FILE DESC NULLS LAST, c.ARRIVED_AT DESC NULLS LAST) AS rn
        FROM contract_records c
    ) WHERE rn = 1
),
spans AS (
    SELECT CONTRACT_ID,
           min(CASE WHEN regexp_matches(INSURED_PERIOD_FROM, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
                    THEN CAST(try_strptime(INSURED_PERIOD_FROM, '%d.%m.%Y') AS DATE) END) AS PERIOD_FROM,
           max(CASE WHEN regexp_matches(INSURED_PERIOD_TO, '^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$')
                    THEN CAST(try_strptime(INSURED_PERIOD_TO, '%d.%m.%Y') AS DATE) END) AS PERIOD_TO
    FROM latest WHERE CONTRACT_ID IS NOT NULL GROUP BY CONTRACT_ID
),
dated AS (
    SELECT c.CLAIM_ID, c.CONTRAT_ID, {{business_date_expr}} AS BUSINESS_DATE, c.FEED_FILE,
           timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT
    FROM claim_records c
)
SELECT d.CLAIM_ID, d.CONTRAT_ID, d.BUSINESS_DATE, s.PERIOD_FROM, s.PERIOD_TO,
       CASE WHEN d.BUSINESS_DATE < s.PERIOD_FROM THEN 'before_period'
            WHEN d.BUSINESS_DATE > s.PERIOD_TO THEN 'after_period' END AS REASON,
       d.FEED_FILE, d.ARRIVED_AT
FROM dated d JOIN spans s ON s.CONTRACT_ID = d.CONTRAT_ID
WHERE d.BUSINESS_DATE IS NOT NULL
  AND (d.BUSINESS_DATE < s.PERIOD_FROM OR d.BUSINESS_DATE > s.PERIOD_TO)
