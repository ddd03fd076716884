divergent AS (
    SELECT DISTINCT doc_key FROM slaughter_report
    WHERE verdict IN ('PENDENTE INTEGRACAO', 'QUANT. COM DIVERGECIA', 'OP M.P <> OP P.A')
),
worklist AS (
    SELECT h.doc_key, '${user}' AS "user", m.profile,
           CASE rtrim(m.profile) WHEN 'ABT0103' THEN '1' WHEN 'ABT0112' THEN '1'
                WHEN 'ABT0113' THEN '1' WHEN 'CPA0101' THEN '2' WHEN 'VDA0203' THEN '10'
                WHEN 'VDA0501' THEN '9' END AS event_type,
           CASE rtrim(m.profile) WHEN 'ABT0103' THEN 'Romaneio de Gado'
                WHEN 'ABT0112' THEN 'Bovino/Suíno - Abate - Romaneio de abate valorizado peso vivo'
                WHEN 'ABT0113' THEN 'Bovino/Suíno - Abate - Romaneio de abate valorizado peso morto'
                WHEN 'CPA0101' THEN 'Pedido de Compra'
                WHEN 'VDA0203' THEN 'Autorização Devolução Venda'
                WHEN 'VDA0501' THEN 'Romaneio de Venda' END AS text
    FROM inbound_header h
    JOIN move_type m ON m.move_type = h.move_type
    WHERE h.move_type = 'T817'
      AND h.doc_key IN (SELECT doc_key FROM divergent)
      AND rtrim(m.integrates) = 'S'
      AND rtrim(m.profile) IN ('ABT0103', 'ABT0112', 'ABT0113', 'CPA0101', 'VDA0203', 'VDA0501')
)
