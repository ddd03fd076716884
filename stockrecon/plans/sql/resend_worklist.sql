WITH ${slaughter}, ${worklist}
SELECT * FROM worklist
