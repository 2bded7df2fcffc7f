SELECT *
FROM credit_borrowers
WHERE target IN (0, 1) AND COLUMNS(*) IS NOT NULL
QUALIFY count(DISTINCT target) OVER () = 2
