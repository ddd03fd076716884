WITH ${items},
pairs AS (
    SELECT CASE mv.source_branch WHEN '210' THEN '0102' WHEN '220' THEN '0103'
                WHEN '280' THEN '0104' WHEN '510' THEN '0105' END AS branch,
           CAST(CAST(try_strptime(g.issue_date, '%Y%m%d') AS DATE) - mv.stock_date AS INTEGER) AS lag_days
    FROM movement mv
    JOIN ledger_item_totals g
      ON upper(g.doc_key) = upper(rtrim(mv.doc_key)) AND g.item_no = mv.item_no
    WHERE regexp_full_match(g.issue_date, '[0-9]{8}')
      AND try_strptime(g.issue_date, '%Y%m%d') IS NOT NULL
)
SELECT branch, lag_days, count(*) AS pairs FROM pairs GROUP BY branch, lag_days
