-- The sizes of the hash space that are compared.
SELECT unnest([1000, 5000, 20000]) AS buckets
