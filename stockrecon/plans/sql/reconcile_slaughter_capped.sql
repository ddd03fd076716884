WITH ${slaughter}
SELECT branch_label, production_date, issue_date, leg_label, legacy_product, target_product,
       description, unit, source_qty, ledger_qty, verdict, doc_no, link_key, order_no, doc_key
FROM slaughter_report
ORDER BY sort_branch NULLS FIRST, production_date NULLS FIRST, link_key NULLS FIRST,
         sort_leg DESC NULLS LAST, verdict NULLS FIRST, legacy_product NULLS FIRST,
         description NULLS FIRST
LIMIT 1000000
