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
),
trimmed AS (
    SELECT workbook, row_no, cell_type, if(occurrence = 1, base, NULL) AS name,
           regexp_replace(cell_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM cells JOIN named USING (workbook, col_no)
    WHERE row_no > 0
),
lines AS (
    SELECT workbook, row_no, max(text) FILTER (name = 'sap') AS id, max(text) FILTER (name = 'status') AS status,
           max(if(cell_type = 'date', split_part(text, 'T', 1), text)) FILTER (name = 'date_of_birth') AS born
    FROM trimmed
    GROUP BY workbook, row_no
),
numbered AS (
    SELECT *,
           CASE WHEN regexp_full_match(id, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(id AS decimal(38, 12)) END AS n,
           TRY_CAST(if(n - floor(n) = 0.5, floor(n) + abs(floor(n) % 2), round(n)) AS bigint) AS sap
    FROM lines
),
dated AS (
    SELECT *, regexp_extract(born, '^(\d\d?)[/.-](\d\d?)[/.-](\d{4}|\d\d)$', ['d', 'm', 'y']) AS part FROM numbered
),
written AS (
    SELECT *, if(length(part.y) = 2, if(part.y < '30', '20', '19'), '') || part.y AS year,
           if(year = '', born, concat_ws('-', year, lpad(part.m, 2, '0'), lpad(part.d, 2, '0'))) AS iso
    FROM dated
)
SELECT workbook, row_no, sap,
       CASE WHEN regexp_full_match(iso, '\d{4}-\d\d-\d\d') AND iso >= '0001'
            THEN TRY_CAST(iso AS date) END AS date_of_birth,
       status
FROM written
