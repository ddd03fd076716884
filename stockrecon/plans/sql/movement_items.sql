WITH ${items}
SELECT direction, doc_key, item_no, product, qty, aux_qty, stock_date, move_type, profile
FROM movement
