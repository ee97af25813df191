-- Silver in the shape of gold.
SELECT * FROM incoming
