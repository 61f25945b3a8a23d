WITH studies AS (
    SELECT line_no,
           string_split(if(studycountries IN $tokens, '', studycountries), '|').$tidy AS places,
           list_transform(
               [enrollmentstartyear, enrollmentendyear, numberofreceptors],
               lambda cell: CASE WHEN regexp_full_match((cell).$strip, '[0-9]{1,9}')
                                 THEN (cell).$strip::INT END
           ) AS numbers
    FROM exposure_events
)
SELECT head_key, predicate, tail_key, count(*) AS n_rows,
       list_unique(flatten(list(papers)))::BIGINT AS n_papers,
       coalesce(array_to_string(list_sort(list_distinct(flatten(list(places)))), '|'), '')
           AS countries,
       min(numbers[1]) AS first_year, max(numbers[2]) AS last_year, max(numbers[3]) AS largest_study
FROM $dump_rows JOIN studies USING (line_no)
WHERE source = 'CTD_exposure_events' AND head_key <> tail_key
GROUP BY ALL
