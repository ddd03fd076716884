WITH scoped AS (
    SELECT rtrim(branch) AS branch, qty,
           coalesce(rtrim(posting_type) NOT IN ('999', '498')
                    AND coalesce(link_key, '') NOT LIKE '%-%'
                    AND reversed IS NOT NULL AND rtrim(reversed) = ''
                    AND deleted IS NOT NULL AND rtrim(deleted) = '', FALSE) AS in_item,
           coalesce(deleted IS NOT NULL AND rtrim(deleted) = '' AND link_key LIKE '%-%'
                    AND rtrim(reversed) <> 'S', FALSE) AS in_slaughter
    FROM ledger
)
SELECT branch,
       CASE WHEN in_item AND in_slaughter THEN 'both' WHEN in_item THEN 'item'
            WHEN in_slaughter THEN 'slaughter' ELSE 'none' END AS scope,
       count(*) AS postings, sum(qty) AS qty
FROM scoped
GROUP BY 1, 2
