"""DuckDB SQL equivalents of the matrix queries."""

MATRIX_COORDINATES = """
SELECT * FROM (
    SELECT label, row_idx, (generate_subscripts(cells, 1) - 1)::INTEGER AS col_idx,
           unnest(cells) AS value
    FROM matrix_rows
)
WHERE value <> 0
"""

USAGE_SPEND_PRODUCT = f"""
WITH cells AS MATERIALIZED (SELECT * FROM ({MATRIX_COORDINATES}) WHERE isfinite(value))
SELECT a.col_idx AS usage_col, b.col_idx AS spend_col, round(sum(a.value * b.value), 6) AS value
FROM cells a JOIN cells b USING (row_idx)
WHERE a.label = 'usage' AND b.label = 'spend'
GROUP BY 1, 2 HAVING round(sum(a.value * b.value), 6) <> 0
"""
