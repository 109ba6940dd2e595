-- The latest version (ties broken by row content, greatest first) of each contract key: by parsed creation time (NULL oldest), arrival, then file name.
SELECT * EXCLUDE (rn) FROM (
    SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT),
           row_number() OVER (PARTITION BY c.SOURCE_SYSTEM, c.CONTRACT_ID
                              ORDER BY ({{creation_time_expr}}) DESC NULLS LAST, c.ARRIVED_AT DESC, c.FEED_FILE DESC,
                                       c.SOURCE_SYSTEM DESC NULLS LAST, c.CONTRACT_ID DESC NULLS LAST, c.CONTRACT_TYPE DESC NULLS LAST, c.INSURED_PERIOD_FROM DESC NULLS LAST, c.INSURED_PERIOD_TO DESC NULLS LAST, c.CREATION_DATE DESC NULLS LAST, c.FEED_FILE DESC NULLS LAST, c.ARRIVED_AT DESC NULLS LAST) AS rn
    FROM contract_records c
) WHERE rn = 1
