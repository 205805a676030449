-- The known cluster sizes and their nominal set-up.
SELECT *
FROM (VALUES ('small', 1, 3, 12, 1), ('medium', 2, 6, 24, 2), ('large', 4, 12, 48, 3), ('xlarge', 8, 18, 72, 3))
     AS setups(flavor, size_factor, producers, num_partitions, replication)
