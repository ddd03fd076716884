WITH ${slaughter}
SELECT * FROM slaughter_ledger_totals
