WITH widths(source, fewest, most) AS (
    VALUES ('CTD_chemicals_diseases', 10, 10), ('CTD_exposure_events', 43, 44),
           ('CTD_pheno_term_ixns', 13, 14)
), counted AS (
    SELECT *, len(string_split(regexp_replace(raw_text, '"[^"]*"', '', 'g'), ','))::INT AS n_cells
    FROM dump_records JOIN widths USING (source)
    WHERE NOT starts_with(raw_text, '#') AND trim(raw_text, ' ') <> ''
)
SELECT record_no, source, file_no, n_cells,
       if(n_cells > most, 'too_long', 'too_short') AS problem, raw_text
FROM counted
WHERE n_cells NOT BETWEEN fewest AND most
