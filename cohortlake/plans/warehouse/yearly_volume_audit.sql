WITH ct AS (
    SELECT * FROM provisions
    WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref = '039'
      AND prov_ref IN (SELECT code FROM code_sets WHERE set_name = 'ct_abdominal')
)
SELECT number::int AS extract_year, count(start_date) AS n_rows, n_rows >= 1900 AS near_cap,
       (sum(n_rows) OVER ())::bigint AS total_rows
FROM range(2006, 2027) AS years(number) LEFT JOIN ct ON year(start_date) = number
GROUP BY number
