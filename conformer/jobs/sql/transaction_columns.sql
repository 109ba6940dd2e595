'Europe 3' AS CONTRACT_SOURCE_SYSTEM,
CAST(c.CONTRAT_ID AS BIGINT) AS CONTRACT_SOURCE_SYSTEM_ID,
{{source_system_id_expr}} AS SOURCE_SYSTEM_ID,
{{transaction_type_expr}} AS TRANSACTION_TYPE,
{{direction_expr}} AS TRANSACTION_DIRECTION,
{{conformed_value_expr}} AS CONFORMED_VALUE,
{{business_date_expr}} AS BUSINESS_DATE,
{{creation_time_expr}} AS CREATION_DATE
