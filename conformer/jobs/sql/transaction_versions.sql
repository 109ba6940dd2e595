-- Every state that each transaction has had, with its period of validity.
WITH RECURSIVE
{{transaction_version_ctes}}
SELECT * FROM transaction_versions
