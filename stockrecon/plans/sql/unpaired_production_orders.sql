WITH ${slaughter}
SELECT order_no, count(*) AS rows, count(DISTINCT leg_label) AS legs,
       count(DISTINCT doc_key) AS documents
FROM slaughter_report
WHERE order_no IS NOT NULL
GROUP BY order_no
HAVING count(*) <> 2
