WITH seen AS (
    SELECT DISTINCT rtrim(branch) AS branch FROM inbound_header WHERE branch IS NOT NULL
    UNION
    SELECT DISTINCT rtrim(branch) FROM outbound_header WHERE branch IS NOT NULL
),
pairs(source_code, target_code, label) AS (
    VALUES ('210', '0102', '0102 - CONTAGEM'), ('220', '0103', '0103 - PARA DE MINAS'),
           ('280', '0104', '0104 - PORANGATU'), ('510', '0105', '0105 - PARAISO')
)
SELECT s.branch, coalesce(p.source_code, s.branch) AS source_code,
       coalesce(p.target_code, s.branch) AS target_code, coalesce(p.label, s.branch) AS label,
       p.source_code IS NOT NULL AS known
FROM seen s
LEFT JOIN pairs p ON s.branch = p.source_code OR s.branch = p.target_code
