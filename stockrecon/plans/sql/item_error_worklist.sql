WITH ${items}
SELECT DISTINCT doc_key, item_no FROM reconciled WHERE status <> '8'
