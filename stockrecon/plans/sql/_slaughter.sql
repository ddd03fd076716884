slaughter_lines AS (
    SELECT rtrim(h.branch) AS source_branch, h.move_date, i.doc_key, i.item_no, i.subitem_no,
           h.doc_no, i.product, r.sex, p.description, sum(i.qty) AS qty
    FROM inbound_header h
    JOIN inbound_item i ON i.doc_key = h.doc_key
    LEFT JOIN product_ref r ON r.product = i.product
    LEFT JOIN product p ON p.product = i.product
    WHERE h.move_type = 'T817' AND ${slaughter_scope}
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
),
slaughter_source_totals AS (
    SELECT CASE source_branch WHEN '210' THEN '0102' WHEN '220' THEN '0103'
                WHEN '280' THEN '0104' WHEN '510' THEN '0105' ELSE source_branch END AS branch,
           move_date AS production_date, doc_key, item_no, subitem_no, doc_no,
           coalesce(doc_key, '') || '-' || coalesce(CAST(item_no AS VARCHAR), '') AS link_key,
           CASE WHEN subitem_no = 0 THEN 'RE0' ELSE 'PR0' END AS leg,
           CASE WHEN subitem_no = 0 AND upper(rtrim(sex)) = 'M' THEN '80'
                WHEN subitem_no = 0 AND upper(rtrim(sex)) = 'F' THEN '90'
                ELSE product END AS legacy_product,
           CASE WHEN subitem_no = 0 AND upper(rtrim(sex)) = 'M' THEN 'BOVINO MACHO - ABATE'
                WHEN subitem_no = 0 AND upper(rtrim(sex)) = 'F' THEN 'BOVINO FEMEA - ABATE'
                ELSE description END AS description,
           CAST(qty AS DECIMAL(38,3)) AS qty
    FROM slaughter_lines
),
slaughter_ledger_totals AS (
    SELECT rtrim(branch) AS branch, rtrim(link_key) AS link_key, rtrim(issue_date) AS issue_date,
           rtrim(unit) AS unit, rtrim(target_product) AS target_product, rtrim(leg) AS leg,
           rtrim(order_no) AS order_no, sum(qty) AS qty
    FROM ledger
    WHERE deleted IS NOT NULL AND rtrim(deleted) = ''
      AND link_key LIKE '%-%' AND rtrim(reversed) <> 'S'
    GROUP BY 1, 2, 3, 4, 5, 6, 7
),
slaughter_joined AS (
    SELECT s.*, x.target_product, g.issue_date AS ledger_issue_date, g.unit AS ledger_unit,
           g.order_no, g.qty AS ledger_qty, g.link_key IS NOT NULL AS has_group
    FROM slaughter_source_totals s
    LEFT JOIN xref_live x ON x.legacy_key = upper(rtrim(s.legacy_product))
    LEFT JOIN slaughter_ledger_totals g
           ON upper(g.link_key) = upper(rtrim(s.link_key))
          AND upper(g.branch) = upper(rtrim(s.branch))
          AND upper(rtrim(left(g.leg, 2))) = upper(rtrim(left(s.leg, 2)))
),
slaughter_report AS MATERIALIZED (
    SELECT CASE branch WHEN '0102' THEN '0102 - CONTAGEM' WHEN '0103' THEN '0103 - PARA DE MINAS'
                WHEN '0104' THEN '0104 - PORANGATU' WHEN '0105' THEN '0105 - PARAISO'
                ELSE branch END AS branch_label,
           production_date,
           CASE WHEN ledger_issue_date IS NULL THEN NULL
                WHEN regexp_full_match(ledger_issue_date, '[0-9]{8}')
                     AND try_strptime(ledger_issue_date, '%Y%m%d') IS NOT NULL
                THEN CAST(try_strptime(ledger_issue_date, '%Y%m%d') AS DATE)
                ELSE DATE '1900-01-01' END AS issue_date,
           CASE leg WHEN 'RE0' THEN 'REQUISIÇÃO' WHEN 'PR0' THEN 'APONTAMENTO' ELSE leg END AS leg_label,
           legacy_product,
           coalesce(target_product, '') AS target_product,
           description,
           CASE WHEN leg = 'PR0' AND coalesce(ledger_unit, '') = '' THEN 'KG'
                WHEN leg = 'RE0' AND coalesce(ledger_unit, '') = '' THEN 'CB'
                ELSE ledger_unit END AS unit,
           qty AS source_qty,
           coalesce(ledger_qty, 0.0) AS ledger_qty,
           CASE
               WHEN NOT has_group THEN 'PENDENTE INTEGRACAO'
               WHEN CAST(CAST(coalesce(ledger_qty, 0.0) AS VARCHAR) AS DECIMAL(38,4)) <> CAST(qty AS DECIMAL(38,4))
                    THEN 'QUANT. COM DIVERGECIA'
               WHEN count(*) OVER (PARTITION BY branch, order_no) <> 2 THEN 'OP M.P <> OP P.A'
               WHEN CAST(CAST(coalesce(ledger_qty, 0.0) AS VARCHAR) AS DECIMAL(38,4)) = CAST(qty AS DECIMAL(38,4))
                    AND qty <> 0 THEN 'OK'
           END AS verdict,
           doc_no, link_key, order_no, doc_key,
           branch AS sort_branch, leg AS sort_leg
    FROM slaughter_joined
)
