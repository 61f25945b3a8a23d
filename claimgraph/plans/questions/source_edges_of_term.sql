SELECT row_number() OVER (ORDER BY turn) AS row_no, * EXCLUDE (head_text, tail_text, turn)
FROM $relations
WHERE contains(head_text, 'lead') AND source = 'CTD_exposure_events'
