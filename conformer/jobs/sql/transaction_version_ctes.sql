-- CTEs giving transaction_versions: each run of midnights on which a transaction's greatest known row says the same.
{{claim_key_ctes}},
{{batch_ctes}},
known AS (
    SELECT {{transaction_columns}}, k.NSE_ID, c.ARRIVED_AT,
           date_trunc('day', greatest(c.ARRIVED_AT, c.first_contract)) + INTERVAL 1 DAY AS known_from
    FROM batched_claims c JOIN claim_keys k ON k.CLAIM_ID = c.CLAIM_ID
    WHERE c.first_contract IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY NSE_ID ORDER BY CREATION_DATE NULLS FIRST, ARRIVED_AT, CONFORMED_VALUE NULLS FIRST,
                                 CONTRACT_SOURCE_SYSTEM_ID, BUSINESS_DATE NULLS FIRST, TRANSACTION_TYPE) AS place
    FROM known
),
nights AS (
    SELECT NSE_ID, known_from, max(max(place)) OVER (PARTITION BY NSE_ID ORDER BY known_from) AS place
    FROM ranked GROUP BY NSE_ID, known_from
),
states AS (
    SELECT r.* EXCLUDE (known_from, ARRIVED_AT, place), n.known_from,
           row(r.CONTRACT_SOURCE_SYSTEM_ID, r.TRANSACTION_TYPE, r.CONFORMED_VALUE, r.BUSINESS_DATE, r.CREATION_DATE) AS state
    FROM nights n JOIN ranked r ON r.NSE_ID = n.NSE_ID AND r.place = n.place
),
changes AS (
    SELECT *, state IS NOT DISTINCT FROM lag(state) OVER (PARTITION BY NSE_ID ORDER BY known_from)
              AND row_number() OVER (PARTITION BY NSE_ID ORDER BY known_from) > 1 AS same
    FROM states
),
transaction_versions AS (
    SELECT CONTRACT_SOURCE_SYSTEM, CONTRACT_SOURCE_SYSTEM_ID, SOURCE_SYSTEM_ID, TRANSACTION_TYPE, TRANSACTION_DIRECTION,
           CONFORMED_VALUE, BUSINESS_DATE, CREATION_DATE, NSE_ID,
           row_number() OVER (PARTITION BY NSE_ID ORDER BY known_from) AS VERSION,
           known_from AS VALID_FROM, lead(known_from) OVER (PARTITION BY NSE_ID ORDER BY known_from) AS VALID_TO
    FROM changes WHERE NOT same
)
