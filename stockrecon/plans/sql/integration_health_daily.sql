WITH ${items_and_slaughter},
item_errors AS (
    SELECT branch, stock_date AS day, count(*) AS item_errors
    FROM reconciled WHERE status <> '8' GROUP BY 1, 2
),
slaughter_divergent AS (
    SELECT left(branch_label, 4) AS branch, production_date AS day, count(*) AS slaughter_divergent
    FROM slaughter_report
    WHERE verdict IN ('PENDENTE INTEGRACAO', 'QUANT. COM DIVERGECIA', 'OP M.P <> OP P.A')
    GROUP BY 1, 2
),
queue_days AS (
    SELECT rtrim(branch) AS branch,
           CAST(try_strptime(rtrim(import_date), '%Y%m%d') AS DATE) AS day,
           count(*) FILTER (WHERE rtrim(status) = '1') AS queue_waiting,
           count(*) FILTER (WHERE rtrim(status) = '3') AS queue_errors
    FROM integration_queue
    WHERE rtrim(status) IN ('1', '3') AND regexp_full_match(rtrim(import_date), '[0-9]{8}')
      AND try_strptime(rtrim(import_date), '%Y%m%d') IS NOT NULL
    GROUP BY 1, 2
),
keys AS (
    SELECT branch, day FROM item_errors
    UNION SELECT branch, day FROM slaughter_divergent
    UNION SELECT branch, day FROM queue_days
)
SELECT k.branch, k.day,
       coalesce(i.item_errors, 0) AS item_errors,
       coalesce(s.slaughter_divergent, 0) AS slaughter_divergent,
       coalesce(q.queue_waiting, 0) AS queue_waiting,
       coalesce(q.queue_errors, 0) AS queue_errors
FROM keys k
LEFT JOIN item_errors i ON i.branch = k.branch AND i.day = k.day
LEFT JOIN slaughter_divergent s ON s.branch = k.branch AND s.day = k.day
LEFT JOIN queue_days q ON q.branch = k.branch AND q.day = k.day
WHERE k.branch IN ('0102', '0103', '0104', '0105')
