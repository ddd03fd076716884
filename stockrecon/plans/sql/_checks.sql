blocking AS (
    SELECT * FROM ledger
    WHERE reversed IS NOT NULL AND rtrim(reversed) = ''
      AND deleted IS NOT NULL AND rtrim(deleted) = ''
      AND rtrim(branch) = '${check_branch_target}'
      AND rtrim(issue_date) BETWEEN '${check_start}' AND '${check_end}'
      AND posting_type NOT LIKE '%998%'
      AND rtrim(note) = '${marker}'
),
closed AS (
    SELECT * FROM production_order
    WHERE rtrim(branch) = '${check_branch_target}'
      AND rtrim(target_product) <> 'MANUTENCAO'
      AND rtrim(issue_date) BETWEEN '${check_start}' AND '${check_end}'
      AND close_date IS NOT NULL AND rtrim(close_date) <> ''
      AND deleted IS NOT NULL AND rtrim(deleted) = ''
)
