-- The classes of a monthly total, ends included.
SELECT *
FROM (VALUES ('LOW', 100000000, 250000000), ('MEDIUM', 250000001, 400000000), ('HIGH', 400000000.01, NULL))
    bands (Class, low, high)
