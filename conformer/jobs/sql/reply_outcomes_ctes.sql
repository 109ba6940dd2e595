-- CTEs classifying lookup replies: replies(REQUEST_VALUE, REQUESTED_AT, STATUS, digest, outcome, outcome_rank).
reply_digests AS (
    SELECT REQUEST_VALUE, timezone('UTC', REQUESTED_AT) AS REQUESTED_AT, STATUS,
           CASE WHEN STATUS = 200 AND json_valid(BODY) THEN
               CASE WHEN json_type(BODY) = 'OBJECT' AND json_type(BODY, '$.Digest') = 'VARCHAR'
                    THEN json_extract_string(BODY, '$.Digest') END
           END AS digest
    FROM lookup_replies
),
replies AS (
    SELECT *,
           CASE WHEN STATUS IS NULL THEN 'no_reply' WHEN STATUS <> 200 THEN 'http_error'
                WHEN digest IS NOT NULL THEN 'ok' ELSE 'bad_body' END AS outcome,
           CASE WHEN STATUS IS NULL THEN 3 WHEN STATUS <> 200 THEN 2
                WHEN digest IS NOT NULL THEN 0 ELSE 1 END AS outcome_rank
    FROM reply_digests
),
chosen_digests AS (
    SELECT REQUEST_VALUE, digest FROM (
        SELECT REQUEST_VALUE, digest,
               row_number() OVER (PARTITION BY REQUEST_VALUE ORDER BY REQUESTED_AT DESC, digest) AS rn
        FROM replies WHERE digest IS NOT NULL
    ) WHERE rn = 1
),
reply_counts AS (
    SELECT REQUEST_VALUE, count(*) AS attempts FROM replies GROUP BY REQUEST_VALUE
)
