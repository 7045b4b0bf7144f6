WITH data AS (SELECT * FROM workbook_cells WHERE row_no > 0 AND cell_value IS NOT NULL),
sizes AS (
    SELECT workbook, sheet, count(DISTINCT row_no) AS n_rows, count(DISTINCT col_no) AS n_columns
    FROM data GROUP BY ALL
),
titles AS (
    SELECT workbook, sheet, string_agg(coalesce(cell_value, 'Unnamed: ' || col_no), '|' ORDER BY col_no) AS headers
    FROM (SELECT DISTINCT workbook, sheet, col_no FROM data)
    LEFT JOIN (SELECT * FROM workbook_cells WHERE row_no = 0) USING (workbook, sheet, col_no)
    GROUP BY ALL
)
SELECT workbook, sheet, coalesce(n_rows, 0) AS n_rows, coalesce(n_columns, 0) AS n_columns,
       coalesce(headers, '') AS headers
FROM (SELECT DISTINCT workbook, sheet FROM workbook_cells)
LEFT JOIN sizes USING (workbook, sheet)
LEFT JOIN titles USING (workbook, sheet)
