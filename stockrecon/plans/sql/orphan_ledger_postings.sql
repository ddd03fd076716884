WITH known AS (
    SELECT upper(rtrim(doc_key)) AS doc_key, item_no FROM inbound_item WHERE item_no IS NOT NULL
    UNION
    SELECT upper(rtrim(doc_key)), item_no FROM outbound_item WHERE item_no IS NOT NULL
),
postings AS (
    SELECT record_no, branch, doc_key, item_text, target_product, posting_type, qty,
           upper(rtrim(doc_key)) AS doc_ci,
           CASE WHEN trim(item_text) = '' THEN 0
                WHEN regexp_full_match(trim(item_text), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(item_text) AS INTEGER) END AS item_key
    FROM ledger
    WHERE rtrim(posting_type) NOT IN ('999', '498')
      AND coalesce(link_key, '') NOT LIKE '%-%'
      AND reversed IS NOT NULL AND rtrim(reversed) = ''
      AND deleted IS NOT NULL AND rtrim(deleted) = ''
      AND doc_key IS NOT NULL AND rtrim(doc_key) <> ''
)
SELECT record_no, branch, doc_key, item_text, target_product, posting_type, qty
FROM postings p
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.doc_key = p.doc_ci AND k.item_no = p.item_key)
