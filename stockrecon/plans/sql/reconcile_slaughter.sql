WITH ${slaughter}
SELECT branch_label, production_date, issue_date, leg_label, legacy_product, target_product,
       description, unit, source_qty, ledger_qty, verdict, doc_no, link_key, order_no, doc_key
FROM slaughter_report
