-- The old gold table with silver merged into it.
SELECT * FROM gold
