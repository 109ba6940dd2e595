-- MD4 hex digest of every distinct claim id.
WITH RECURSIVE
{{claim_key_ctes}}
SELECT CLAIM_ID, NSE_ID FROM claim_keys
