WITH parsed AS (
    SELECT reply_id, regexp_extract(query_text, (
               '\A(?i:MATCH) \(h\)-\[r:RELATES_TO\]->\(t\) (?i:WHERE) toLower\(([ht])\.name\)'
               || ' (?i:CONTAIN)[sS] <text>(?: (?i:AND) r\.predicate = <text>)?'
               || '(?: (?i:AND) r\.source = <text>)? (?i:RETURN) <item>(?:, <item>)*'
               || '(?: (?i:LIMIT) ([0-9]{1,9}))?;?\z')
               .replace('<text>', '''([^''\\]+)''')
               .replace('<item>',
                        '(?:[ht]\.name|r\.predicate|r\.source|r\.pubmed_ids)(?: [aA][sS] \w+)?')
               .replace(' ', '[\x09-\x0d\x20]+'),
           ['side', 'term', 'predicate', 'source', 'max_rows']) AS found
    FROM $clean_replies
)
SELECT reply_id, coalesce(found.side <> '', false) AS supported,
       CASE found.side WHEN 'h' THEN 'head' WHEN 't' THEN 'tail' END AS direction,
       nullif(found.term, '') AS term, nullif(found.predicate, '') AS predicate,
       nullif(found.source, '') AS source, nullif(found.max_rows, '')::INT AS max_rows
FROM parsed
