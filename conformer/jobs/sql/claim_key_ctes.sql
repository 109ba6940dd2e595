-- CTEs computing claim_keys(CLAIM_ID, NSE_ID): the MD4 (RFC 1320) hex digest of every
-- distinct claim id, over the 48 steps of its single 64-byte block (ids up to 55 bytes).
key_ids AS (SELECT DISTINCT CLAIM_ID FROM claim_records WHERE CLAIM_ID IS NOT NULL),
md4_hexed AS (
    SELECT CLAIM_ID, hex(encode(CLAIM_ID)) AS h, octet_length(encode(CLAIM_ID)) AS n FROM key_ids
),
md4_padded AS (
    SELECT CLAIM_ID, list_transform(range(64), lambda i:
        CASE
            WHEN i < n THEN (instr('0123456789ABCDEF', substring(h, 2 * i + 1, 1)) - 1) * 16
                            + (instr('0123456789ABCDEF', substring(h, 2 * i + 2, 1)) - 1)
            WHEN i = n THEN 128
            WHEN i >= 56 THEN ((8 * n) >> (8 * (i - 56))) & 255
            ELSE 0
        END) AS b
    FROM md4_hexed
    WHERE n <= 55
),
md4_words AS (
    SELECT CLAIM_ID, list_transform(range(16), lambda w:
        (b[4 * w + 1] | (b[4 * w + 2] << 8) | (b[4 * w + 3] << 16) | (b[4 * w + 4] << 24))::BIGINT) AS x
    FROM md4_padded
),
md4_steps(i, a, b, c, d, CLAIM_ID, x) AS (
    SELECT 0, 1732584193::BIGINT, 4023233417::BIGINT, 2562383102::BIGINT, 271733878::BIGINT, CLAIM_ID, x
    FROM md4_words
    UNION ALL
    SELECT i + 1, d, t, b, c, CLAIM_ID, x
    FROM (
        SELECT i, a, b, c, d, CLAIM_ID, x,
               ((v << s) | (v >> (32 - s))) & 4294967295 AS t
        FROM (
            SELECT *,
                   (a + f + x[k + 1] + kc) & 4294967295 AS v
            FROM (
                SELECT *,
                    CASE i // 16
                        WHEN 0 THEN (b & c) | (xor(b, 4294967295) & d)
                        WHEN 1 THEN (b & c) | (b & d) | (c & d)
                        ELSE xor(xor(b, c), d)
                    END AS f,
                    CASE i // 16
                        WHEN 0 THEN i % 16
                        WHEN 1 THEN (i % 4) * 4 + (i % 16) // 4
                        ELSE [0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15][i % 16 + 1]
                    END AS k,
                    CASE i // 16
                        WHEN 0 THEN [3, 7, 11, 19][i % 4 + 1]
                        WHEN 1 THEN [3, 5, 9, 13][i % 4 + 1]
                        ELSE [3, 9, 11, 15][i % 4 + 1]
                    END AS s,
                    CASE i // 16 WHEN 0 THEN 0 WHEN 1 THEN 1518500249 ELSE 1859775393 END AS kc
                FROM md4_steps
                WHERE i < 48
            )
        )
    )
),
md4_final AS (
    SELECT CLAIM_ID,
           [(a + 1732584193) & 4294967295, (b + 4023233417) & 4294967295,
            (c + 2562383102) & 4294967295, (d + 271733878) & 4294967295] AS st
    FROM md4_steps
    WHERE i = 48
),
claim_keys AS (
    SELECT CLAIM_ID,
           list_aggregate(list_transform(st, lambda w: printf('%02x%02x%02x%02x', w & 255, (w >> 8) & 255,
                                                        (w >> 16) & 255, (w >> 24) & 255)), 'string_agg', '') AS NSE_ID
    FROM md4_final
)
