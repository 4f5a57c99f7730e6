-- The distinct claims that have a value.
SELECT DISTINCT entity, prop, obj, claim_rank = 'best' AS is_best FROM claims WHERE obj <> ''
