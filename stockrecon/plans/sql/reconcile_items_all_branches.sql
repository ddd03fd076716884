WITH ${items}
SELECT branch, stock_date, direction, doc_key, item_no, product, target_product, ledger_product,
       status, message
FROM reconciled
