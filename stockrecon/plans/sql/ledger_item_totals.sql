WITH ${items}
SELECT * FROM ledger_item_totals
