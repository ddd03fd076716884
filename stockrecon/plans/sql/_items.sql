ledger_groups AS (
    SELECT rtrim(branch) AS branch, rtrim(target_product) AS target_product,
           rtrim(posting_type) AS posting_type, rtrim(order_no) AS order_no,
           rtrim(link_key) AS link_key, rtrim(doc_key) AS doc_key,
           rtrim(issue_date) AS issue_date, rtrim(item_text) AS item_text,
           sum(CAST(CAST(qty AS VARCHAR) AS DECIMAL(38,3))) AS qty,
           sum(CAST(CAST(aux_qty AS VARCHAR) AS DECIMAL(38,3))) AS aux_qty
    FROM ledger
    WHERE rtrim(posting_type) NOT IN ('999', '498')
      AND coalesce(link_key, '') NOT LIKE '%-%'
      AND reversed IS NOT NULL AND rtrim(reversed) = ''
      AND deleted IS NOT NULL AND rtrim(deleted) = ''
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
),
ledger_item_totals AS (
    SELECT branch, target_product, posting_type, order_no, link_key, doc_key, issue_date, item_text,
           CASE posting_type WHEN '010' THEN 'Apontamento' WHEN '501' THEN 'Requisição'
                ELSE posting_type END AS label,
           CASE WHEN trim(item_text) = '' THEN 0
                WHEN regexp_full_match(trim(item_text), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(item_text) AS INTEGER) END AS item_no,
           qty, aux_qty
    FROM ledger_groups
),
movement AS (
    SELECT 'SAIDA' AS direction, i.doc_key, i.item_no, i.product, i.qty, i.aux_qty,
           h.stock_date, h.move_type, m.profile, rtrim(h.branch) AS source_branch
    FROM outbound_header h
    JOIN outbound_item i ON i.doc_key = h.doc_key
    JOIN move_type m ON m.move_type = h.move_type
    WHERE m.profile IN ('ABT0104', 'ABT0105', 'ABT0106', 'PCP0301', 'PCP0302')
      AND ${header_scope} AND i.subitem_no = 0 AND ${qty_test} ${item_filter} AND ${outbound_side}
    UNION ALL
    SELECT 'ENTRADA' AS direction, i.doc_key, i.item_no, i.product, i.qty, i.aux_qty,
           h.stock_date, h.move_type, m.profile, rtrim(h.branch) AS source_branch
    FROM inbound_header h
    JOIN inbound_item i ON i.doc_key = h.doc_key
    JOIN move_type m ON m.move_type = h.move_type
    WHERE m.profile IN ('ABT0104', 'ABT0105', 'ABT0106', 'PCP0301', 'PCP0302')
      AND ${header_scope} AND i.subitem_no = 0 AND ${qty_test} ${item_filter} AND ${inbound_side}
),
item_joined AS (
    SELECT mv.*, x.target_product, g.target_product AS ledger_product, g.qty AS ledger_qty,
           g.aux_qty AS ledger_aux_qty, g.issue_date AS ledger_issue_date,
           g.doc_key IS NOT NULL AS has_group
    FROM movement mv
    LEFT JOIN product p ON p.product = mv.product
    LEFT JOIN xref_live x ON x.legacy_key = upper(rtrim(mv.product))
    LEFT JOIN ledger_item_totals g
           ON upper(g.doc_key) = upper(rtrim(mv.doc_key)) AND g.item_no = mv.item_no
),
item_counted AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY direction, doc_key, product, item_no) AS joined_rows
    FROM item_joined
),
item_status AS (
    SELECT *,
           CASE
               WHEN target_product IS NULL THEN '1'
               WHEN target_product <> ledger_product THEN '2'
               WHEN qty <> ledger_qty THEN '3'
               WHEN NOT has_group THEN '4'
               WHEN aux_qty <> coalesce(ledger_aux_qty, 0) THEN '5'
               WHEN stock_date <> CASE
                        WHEN ledger_issue_date IS NULL THEN NULL
                        WHEN regexp_full_match(ledger_issue_date, '[0-9]{8}')
                             AND try_strptime(ledger_issue_date, '%Y%m%d') IS NOT NULL
                        THEN CAST(try_strptime(ledger_issue_date, '%Y%m%d') AS DATE)
                        ELSE DATE '1900-01-01' END THEN '6'
               WHEN joined_rows > 1 THEN '7'
               ELSE '8'
           END AS status
    FROM item_counted
),
reconciled AS (
    SELECT CASE source_branch WHEN '210' THEN '0102' WHEN '220' THEN '0103'
                WHEN '280' THEN '0104' WHEN '510' THEN '0105' ELSE source_branch END AS branch,
           stock_date, direction, doc_key, item_no, product, target_product, ledger_product, status,
           CASE status WHEN '1' THEN 'Product not mapped' WHEN '2' THEN 'Wrong product posted'
                WHEN '3' THEN 'Quantity mismatch' WHEN '4' THEN 'Not integrated'
                WHEN '5' THEN 'Second quantity mismatch' WHEN '6' THEN 'Date mismatch'
                WHEN '7' THEN 'Duplicate event' ELSE 'Ok' END AS message
    FROM item_status
)
