-- DuckDB has no NFKD, so the compatibility characters that headers are known to use are spelled out.
WITH cells AS (SELECT * FROM workbook_cells WHERE sheet = 'Hoja1' AND cell_value IS NOT NULL),
headers AS (
    SELECT workbook, col_no, max(row_no) > 0 AS kept,
           coalesce(max(cell_value) FILTER (row_no = 0), 'Unnamed: ' || col_no) AS header
    FROM cells
    GROUP BY workbook, col_no
),
named AS (
    SELECT *, strip_accents(translate(header, 'ＳＡＰº' || chr(160), 'SAPo ')) AS unaccented,
           regexp_replace(regexp_replace(unaccented, '[^\w\s]', '', 'g'), '^\s+|\s+$', '', 'g') AS plain,
           coalesce(nullif(regexp_replace(lower(plain), '[\s_]+', '_', 'g'), ''), 'column') AS base,
           row_number() OVER (PARTITION BY workbook, base ORDER BY col_no) AS occurrence
    FROM headers
)
SELECT workbook, col_no, header, if(occurrence = 1, base, base || '_' || occurrence) AS column_name, kept
FROM named
