-- Every row of the three dumps as a triplet, before any filter, with its raw names as `claim`.
WITH diseases AS (
    SELECT line_no, CASE WHEN COLUMNS(* EXCLUDE line_no) NOT IN $tokens
                         THEN COLUMNS(* EXCLUDE line_no) END
    FROM chem_disease
), exposures AS (
    SELECT line_no, CASE WHEN COLUMNS(* EXCLUDE line_no) NOT IN $tokens
                         THEN COLUMNS(* EXCLUDE line_no) END
    FROM exposure_events
), phenotypes AS (
    SELECT line_no, CASE WHEN COLUMNS(* EXCLUDE line_no) NOT IN $tokens
                         THEN COLUMNS(* EXCLUDE line_no) END
    FROM pheno_interactions
), raw AS (
    SELECT 1 AS source_rank, line_no, [chemicalname, diseasename] AS claim,
           chemicalname AS raw_head, chemicalid AS head_id,
           CASE (directevidence).$fold
               WHEN 'marker/mechanism' THEN 'MARKER_MECHANISM'
               WHEN 'therapeutic' THEN 'TREATS'
               ELSE 'ASSOCIATED_WITH' END AS predicate,
           diseasename AS raw_tail, diseaseid AS tail_id, 'Disease' AS tail_type,
           pubmedids AS evidence, directevidence AS direct_evidence
    FROM diseases
    UNION ALL
    SELECT 2, line_no, [exposurestressorname, diseasename, phenotypename],
           exposurestressorname, exposurestressorid,
           CASE WHEN contains((outcomerelationship).$lower, 'cause') THEN 'CAUSES'
                WHEN regexp_matches((outcomerelationship).$lower, 'associated|association')
                THEN 'ASSOCIATED_WITH'
                ELSE 'LINKED_TO' END,
           coalesce(diseasename, phenotypename), if(diseasename IS NULL, NULL, diseaseid),
           if(diseasename IS NULL, 'Phenotype', 'Disease'), reference, NULL
    FROM exposures
    UNION ALL
    SELECT 3, line_no, [chemicalname, phenotypename], chemicalname, chemicalid,
           CASE split_part(interactionactions, '^', 1).$fold
               WHEN 'increases' THEN 'INCREASES'
               WHEN 'decreases' THEN 'DECREASES'
               WHEN 'inhibits' THEN 'DECREASES'
               WHEN 'causes' THEN 'CAUSES'
               ELSE 'ASSOCIATED_WITH' END,
           phenotypename, phenotypeid, 'Phenotype', pubmedids, NULL
    FROM phenotypes
)
SELECT source_rank, $source_names[source_rank] AS source, line_no, claim,
       (raw_head).$strip AS head, (raw_head).$fold AS head_key, head_id, 'Chemical' AS head_type,
       predicate,
       (raw_tail).$strip AS tail, (raw_tail).$fold AS tail_key, tail_id, tail_type,
       coalesce(string_split(evidence, '|').$tidy, []) AS papers, direct_evidence
FROM raw
