WITH m AS (
    SELECT source_month, row_number() OVER (ORDER BY source_month) AS k, count(*) AS n, count(DISTINCT pickup_date) AS d,
           CAST(sum(CAST(total_amount AS DECIMAL(38, 12))) AS DOUBLE) AS r
    FROM fact GROUP BY source_month
), z AS (
    SELECT source_month, pickup_zone_id, count(*) AS n, CAST(sum(CAST(total_amount AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS mean
    FROM fact GROUP BY ALL
), parts AS (
    SELECT b.source_month, b.r - a.r AS revenue_change, (b.d - a.d) * a.r / a.d AS calendar,
           b.d * (b.n / b.d - a.n / a.d) * a.r / a.n AS demand,
           COALESCE((SELECT sum(y.n * (y.mean - x.mean)) FROM z y JOIN z x ON x.pickup_zone_id = y.pickup_zone_id
                     WHERE y.source_month = b.source_month AND x.source_month = a.source_month), 0) AS price
    FROM m b JOIN m a ON a.k = b.k - 1
)
SELECT source_month,
       CAST(round(CAST(revenue_change AS DECIMAL(38, 12)), 2) AS DOUBLE) AS revenue_change,
       CAST(round(CAST(calendar AS DECIMAL(38, 12)), 2) AS DOUBLE) AS calendar,
       CAST(round(CAST(demand AS DECIMAL(38, 12)), 2) AS DOUBLE) AS demand,
       CAST(round(CAST(price AS DECIMAL(38, 12)), 2) AS DOUBLE) AS price,
       CAST(round(CAST(revenue_change - calendar - demand - price AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mix
FROM parts
