-- The latest version (ties broken by row content, greatest first) of each claim: by parsed creation time (NULL oldest), arrival, then file name.
SELECT * EXCLUDE (rn) FROM (
    SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT),
           row_number() OVER (PARTITION BY c.CLAIM_ID
                              ORDER BY ({{creation_time_expr}}) DESC NULLS LAST, c.ARRIVED_AT DESC, c.FEED_FILE DESC,
                                       c.SOURCE_SYSTEM DESC NULLS LAST, c.CLAIM_ID DESC NULLS LAST, c.CONTRACT_SOURCE_SYSTEM DESC NULLS LAST, c.CONTRAT_ID DESC NULLS LAST, c.CLAIM_TYPE DESC NULLS LAST, c.DATE_OF_LOSS DESC NULLS LAST, c.AMOUNT DESC NULLS LAST, c.CREATION_DATE DESC NULLS LAST, c.FEED_FILE DESC NULLS LAST, c.ARRIVED_AT DESC NULLS LAST) AS rn
    FROM claim_records c
) WHERE rn = 1
