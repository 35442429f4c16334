SELECT payment_type_id, count(*) AS rows FROM stg_trips
WHERE payment_type_id IS NOT NULL AND payment_type_id NOT IN (0, 1, 2, 3, 4, 5, 6)
GROUP BY payment_type_id
