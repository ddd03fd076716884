WITH ${checks}
SELECT l.record_no, l.branch, l.target_product, l.posting_type, l.leg, l.order_no, l.link_key,
       l.doc_key, l.item_text, l.issue_date, l.qty, l.aux_qty, l.unit, l.reversed, l.note,
       CASE WHEN b.record_no IS NOT NULL THEN '*' ELSE l.deleted END AS deleted,
       CASE WHEN b.record_no IS NOT NULL THEN l.record_no ELSE l.deleted_record_no END
           AS deleted_record_no
FROM ledger l
LEFT JOIN (SELECT DISTINCT record_no FROM blocking) b ON b.record_no = l.record_no
