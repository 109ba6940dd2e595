-- Claim rows dropped or losing a value in the load, with their problem codes.
WITH m AS (
    SELECT c.* REPLACE (timezone('UTC', c.ARRIVED_AT) AS ARRIVED_AT),
           list_filter([
               CASE WHEN NOT coalesce(c.CONTRAT_ID IN (SELECT CONTRACT_ID FROM contract_records), false) THEN 'no_contract' END,
               CASE WHEN ({{source_system_id_expr}}) IS NULL THEN 'bad_source_id' END,
               CASE WHEN ({{business_date_expr}}) IS NULL THEN 'bad_loss_date' END,
               CASE WHEN ({{creation_time_expr}}) IS NULL THEN 'bad_creation_date' END,
               CASE WHEN ({{conformed_value_expr}}) IS NULL THEN 'bad_amount' END
           ], lambda x: x IS NOT NULL) AS REASONS
    FROM claim_records c
)
SELECT * FROM m WHERE len(REASONS) > 0
