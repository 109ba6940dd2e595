-- Per requested value: how the lookup service answered.
WITH
{{reply_outcomes_ctes}},
last_outcome AS (
    SELECT REQUEST_VALUE, outcome FROM (
        SELECT REQUEST_VALUE, outcome,
               row_number() OVER (PARTITION BY REQUEST_VALUE ORDER BY REQUESTED_AT DESC, outcome_rank) AS rn
        FROM replies
    ) WHERE rn = 1
)
SELECT r.REQUEST_VALUE, count(*) AS REQUESTS,
       count(*) FILTER (WHERE r.outcome = 'ok') AS OK,
       count(*) FILTER (WHERE r.outcome = 'bad_body') AS BAD_BODY,
       count(*) FILTER (WHERE r.outcome = 'http_error') AS HTTP_ERROR,
       count(*) FILTER (WHERE r.outcome = 'no_reply') AS NO_REPLY,
       any_value(l.outcome) AS LAST_OUTCOME,
       count(DISTINCT r.digest) AS DISTINCT_DIGESTS
FROM replies r JOIN last_outcome l ON l.REQUEST_VALUE = r.REQUEST_VALUE
GROUP BY r.REQUEST_VALUE
