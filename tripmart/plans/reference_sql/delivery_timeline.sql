WITH landed AS (
    SELECT source_month, landed_at FROM trip_records
    UNION ALL SELECT source_month, landed_at FROM trip_reloads
), d AS (
    SELECT source_month, landed_at, count(*) AS rows FROM landed GROUP BY ALL
), latest AS (
    SELECT source_month, max(landed_at) AS landed_at FROM d GROUP BY source_month
)
SELECT d.source_month, d.landed_at, d.rows,
       CAST(row_number() OVER (PARTITION BY d.source_month ORDER BY d.landed_at) AS INTEGER) AS delivery_number,
       d.landed_at = l.landed_at AS is_current,
       (SELECT x.rows FROM d x WHERE x.source_month = d.source_month AND x.landed_at = l.landed_at) AS raw_rows
FROM d JOIN latest l ON d.source_month = l.source_month
