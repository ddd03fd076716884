WITH ${items}
SELECT direction, doc_key, item_no, product, target_product, ledger_product, status, message
FROM reconciled
