WITH stored AS (
    WITH ${items}
    SELECT doc_key, item_no, list_sort(list(DISTINCT status)) AS statuses FROM reconciled GROUP BY 1, 2
),
repaired_ledger AS (
    SELECT * REPLACE (CASE WHEN rtrim(reversed) = '' AND rtrim(deleted) = '' AND posting_type NOT LIKE '%998%'
                                AND rtrim(note) = '${marker}' THEN '*' ELSE deleted END AS deleted)
    FROM ledger
),
repaired AS (
    WITH ledger AS (SELECT * FROM repaired_ledger), ${items}
    SELECT doc_key, item_no, list_sort(list(DISTINCT status)) AS statuses FROM reconciled GROUP BY 1, 2
)
SELECT s.doc_key, s.item_no, s.statuses AS before, r.statuses AS after
FROM stored s JOIN repaired r ON r.doc_key = s.doc_key AND r.item_no IS NOT DISTINCT FROM s.item_no
WHERE s.statuses <> r.statuses
