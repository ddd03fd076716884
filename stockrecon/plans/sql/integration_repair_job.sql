SELECT 'ledger' AS table_name, record_no, branch, doc_key, issue_date
FROM ledger
WHERE rtrim(reversed) = '' AND rtrim(deleted) = '' AND posting_type NOT LIKE '%998%'
  AND rtrim(note) = '${marker}'
UNION ALL
SELECT 'production_order', record_no, branch, doc_key, issue_date
FROM production_order
WHERE rtrim(target_product) <> 'MANUTENCAO' AND rtrim(close_date) <> '' AND rtrim(deleted) = ''
