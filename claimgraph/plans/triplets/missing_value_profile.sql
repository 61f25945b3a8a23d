-- The row of nulls that is added to each table keeps the columns of an empty one.
WITH cells AS (
    SELECT 'chem_disease' AS table_name, *
    FROM (FROM chem_disease UNION ALL BY NAME SELECT NULL AS line_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'exposure_events', *
    FROM (FROM exposure_events UNION ALL BY NAME SELECT NULL AS line_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL
    SELECT 'pheno_interactions', *
    FROM (FROM pheno_interactions UNION ALL BY NAME SELECT NULL AS line_no)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
), classes AS (
    SELECT table_name, column_name,
           CASE WHEN line_no IS NULL THEN NULL
                WHEN cell IS NULL THEN 'null'
                WHEN cell IN $tokens THEN 'token'
                WHEN (cell).$strip = '' THEN 'blank'
                WHEN (cell).$strip <> cell THEN 'padded'
                ELSE 'plain' END AS class
    FROM cells
)
SELECT table_name, column_name, count(class) AS n_rows,
       count(*) FILTER (class = 'null') AS n_null, count(*) FILTER (class = 'token') AS n_token,
       count(*) FILTER (class = 'blank') AS n_blank, count(*) FILTER (class = 'padded') AS n_padded,
       count(*) FILTER (class = 'plain') AS n_plain
FROM classes
GROUP BY ALL
