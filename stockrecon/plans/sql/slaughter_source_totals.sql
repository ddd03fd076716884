WITH ${slaughter}
SELECT branch, production_date, doc_key, item_no, subitem_no, doc_no, link_key, leg,
       legacy_product, description, qty
FROM slaughter_source_totals
