WITH ${slaughter}
SELECT DISTINCT doc_key FROM slaughter_report
WHERE verdict IN ('PENDENTE INTEGRACAO', 'QUANT. COM DIVERGECIA', 'OP M.P <> OP P.A')
