WITH scoped AS (
    SELECT *,
           coalesce(rtrim(posting_type) NOT IN ('999', '498')
                    AND coalesce(link_key, '') NOT LIKE '%-%'
                    AND reversed IS NOT NULL AND rtrim(reversed) = ''
                    AND deleted IS NOT NULL AND rtrim(deleted) = '', FALSE) AS in_item,
           coalesce(deleted IS NOT NULL AND rtrim(deleted) = '' AND link_key LIKE '%-%'
                    AND rtrim(reversed) <> 'S', FALSE) AS in_slaughter
    FROM ledger
)
SELECT record_no, rtrim(branch) AS branch, rtrim(doc_key) AS doc_key, rtrim(link_key) AS link_key,
       rtrim(item_text) AS item_text,
       CASE WHEN trim(item_text) = '' THEN 0
            WHEN regexp_full_match(trim(item_text), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(item_text) AS INTEGER) END AS item_no,
       rtrim(issue_date) AS issue_date,
       CASE WHEN regexp_full_match(rtrim(issue_date), '[0-9]{8}')
            THEN CAST(try_strptime(rtrim(issue_date), '%Y%m%d') AS DATE) END AS issue_day,
       rtrim(target_product) AS target_product, qty,
       deleted IS NOT NULL AND rtrim(deleted) = '' AS live,
       CASE WHEN in_item THEN 'item' WHEN in_slaughter THEN 'slaughter' ELSE 'none' END AS scope
FROM scoped
