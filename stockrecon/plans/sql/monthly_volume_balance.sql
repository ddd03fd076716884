WITH ${items},
targets AS (SELECT legacy_key, min(target_product) AS target_product FROM xref_live GROUP BY 1),
sides AS (
    SELECT CASE source_branch WHEN '210' THEN '0102' WHEN '220' THEN '0103'
                WHEN '280' THEN '0104' WHEN '510' THEN '0105' END AS branch,
           CAST(date_trunc('month', stock_date) AS DATE) AS month, t.target_product,
           mv.qty AS source_qty, 0 AS ledger_qty
    FROM movement mv LEFT JOIN targets t ON t.legacy_key = upper(rtrim(mv.product))
    UNION ALL
    SELECT branch,
           CASE WHEN regexp_full_match(issue_date, '[0-9]{8}')
                THEN CAST(date_trunc('month', try_strptime(issue_date, '%Y%m%d')) AS DATE) END,
           target_product, 0, qty
    FROM ledger_item_totals WHERE doc_key <> ''
)
SELECT branch, month, target_product,
       CAST(coalesce(sum(source_qty), 0) AS DECIMAL(38,3)) AS source_qty,
       CAST(coalesce(sum(ledger_qty), 0) AS DECIMAL(38,3)) AS ledger_qty,
       CAST(coalesce(sum(source_qty), 0) - coalesce(sum(ledger_qty), 0) AS DECIMAL(38,3)) AS difference
FROM sides GROUP BY branch, month, target_product
