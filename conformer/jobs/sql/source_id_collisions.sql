-- Integer source-system ids shared by two or more distinct claim ids.
WITH ids AS (
    SELECT c.CLAIM_ID, {{source_system_id_expr}} AS sid
    FROM (SELECT DISTINCT CLAIM_ID FROM claim_records WHERE CLAIM_ID IS NOT NULL) c
)
SELECT sid AS SOURCE_SYSTEM_ID, list_sort(list(CLAIM_ID)) AS CLAIM_IDS, CAST(count(*) AS INTEGER) AS N_IDS
FROM ids
WHERE sid IS NOT NULL
GROUP BY sid
HAVING count(*) > 1
