WITH ${items}
SELECT upper(doc_key) AS doc_key, item_no, count(*) AS groups, count(DISTINCT order_no) AS orders,
       CAST(sum(qty) AS DECIMAL(38,3)) AS qty
FROM ledger_item_totals
WHERE item_no IS NOT NULL
GROUP BY upper(doc_key), item_no
HAVING count(*) >= 2
