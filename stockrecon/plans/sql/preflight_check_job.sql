WITH ${checks}
SELECT 'blocking_movements' AS "check", count(*) AS violations, count(*) = 0 AS passed
FROM blocking
UNION ALL
SELECT 'closed_production_orders', count(*), count(*) = 0 FROM closed
