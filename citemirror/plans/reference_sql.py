"""Reference SQL (DuckDB dialect) for the mirror's jobs, used as an independent test.

Each constant is a complete query over the tables ``baseline_records`` and
``update_records`` registered as views.  The SQL restates the rules from
scratch with DuckDB's JSON functions, so agreement with the Spark jobs checks
the extraction, ranking and report logic against a second implementation.
"""

from __future__ import annotations

# Text of a JSON node: the string itself, or the "#text" of an object.
_TEXT_OF = """CASE json_type({x}) WHEN 'VARCHAR' THEN json_extract_string({x}, '$')
    WHEN 'OBJECT' THEN json_extract_string({x}, '$."#text"') END"""


def _text_of(x: str) -> str:
    return _TEXT_OF.format(x=x)


def _uuid5(x: str) -> str:
    h = f"sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode({x}))"
    return (f"CASE WHEN {x} IS NOT NULL THEN substr({h},1,8) || '-' || substr({h},9,4) || '-5' || substr({h},14,3)"
            f" || '-' || substr('89ab', (('0x' || substr({h},17,1))::INT % 4) + 1, 1) || substr({h},18,3)"
            f" || '-' || substr({h},21,12) END")


_ABSTRACT = f"""CASE json_type(a)
    WHEN 'ARRAY' THEN NULLIF(array_to_string(list_filter(list_transform(from_json(a, '["JSON"]'),
        lambda s: {_text_of('s')}), lambda t: t IS NOT NULL), ' '), '')
    ELSE {_text_of('a')} END"""

CHANGE_LOG_SQL = f"""
WITH b AS (
  SELECT 'baseline' AS feed, file_name, record_index, ingestion_ts, raw_data, raw_data::JSON AS d
  FROM baseline_records
  UNION ALL
  SELECT 'updates', file_name, record_index, ingestion_ts, raw_data, raw_data::JSON FROM update_records
),
c AS (
  SELECT feed, file_name, record_index, ingestion_ts, raw_data, json_extract(d, '$.MedlineCitation') AS c,
         json_extract(d, '$.MedlineCitation.Article.Abstract.AbstractText') AS a,
         json_extract(d, '$.MedlineCitation.Article.Journal.JournalIssue.PubDate') AS p
  FROM b WHERE json_extract_string(d, '$._record_type') = 'citation'
),
ups AS (
  SELECT feed, file_name, record_index, ingestion_ts,
    {_text_of("json_extract(c, '$.PMID[0]')")} AS pmid,
    {_text_of("json_extract(c, '$.Article.ArticleTitle')")} AS title,
    {_ABSTRACT} AS abstract_text,
    COALESCE(json_extract_string(p, '$.Year'),
             NULLIF(regexp_extract(json_extract_string(p, '$.MedlineDate'), '[0-9]{{4}}'), '')) AS pub_year,
    json_extract_string(p, '$.Month') AS pub_month,
    json_extract_string(p, '$.Day') AS pub_day,
    json_extract_string(p, '$.MedlineDate') AS medline_date,
    json_extract(c, '$.Article.AuthorList.Author')::VARCHAR AS authors,
    json_extract(c, '$.MeshHeadingList.MeshHeading')::VARCHAR AS mesh_terms,
    from_json(json_extract(c, '$.Article.Language'), '["VARCHAR"]') AS languages,
    json_extract_string(list_filter(from_json(json_extract(c, '$.Article.ELocationID'), '["JSON"]'),
        lambda e: json_extract_string(e, '$."@EIdType"') = 'doi')[1], '$."#text"') AS doi,
    'upsert' AS operation, raw_data
  FROM c
),
blocks AS (
  SELECT file_name, record_index, ingestion_ts,
         unnest(from_json(json_extract(d, '$.DeleteCitation'), '["JSON"]')) AS blk
  FROM b WHERE feed = 'updates' AND json_extract_string(d, '$._record_type') = 'delete'
),
dels AS (
  SELECT 'updates' AS feed, file_name, record_index, ingestion_ts,
         unnest(from_json(json_extract(blk, '$.PMID'), '["JSON"]')) AS pj
  FROM blocks
),
change_log AS (
  SELECT * FROM ups
  UNION ALL
  SELECT feed, file_name, record_index, ingestion_ts, {_text_of('pj')} AS pmid,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'delete', NULL
  FROM dels
)
"""

CURRENT_SQL_CTE = CHANGE_LOG_SQL + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC,
                               record_index DESC) AS rn
  FROM change_log WHERE pmid IS NOT NULL
),
parts AS (
  SELECT *,
    CASE WHEN pub_year IS NOT NULL AND pub_year <> '' THEN
           CASE WHEN regexp_full_match(trim(pub_year, ' '), '[0-9]+') THEN TRY_CAST(trim(pub_year, ' ') AS INT) END
         ELSE COALESCE(TRY_CAST(NULLIF(regexp_extract(medline_date, '[0-9]{{4}}'), '') AS INT), 1900) END AS y,
    CASE WHEN regexp_full_match(pub_month, '[0-9]+') THEN TRY_CAST(pub_month AS INT)
         ELSE COALESCE(CASE lower(pub_month)
           WHEN 'jan' THEN 1 WHEN 'january' THEN 1 WHEN 'feb' THEN 2 WHEN 'february' THEN 2
           WHEN 'mar' THEN 3 WHEN 'march' THEN 3 WHEN 'apr' THEN 4 WHEN 'april' THEN 4 WHEN 'may' THEN 5
           WHEN 'jun' THEN 6 WHEN 'june' THEN 6 WHEN 'jul' THEN 7 WHEN 'july' THEN 7
           WHEN 'aug' THEN 8 WHEN 'august' THEN 8 WHEN 'sep' THEN 9 WHEN 'september' THEN 9
           WHEN 'oct' THEN 10 WHEN 'october' THEN 10 WHEN 'nov' THEN 11 WHEN 'november' THEN 11
           WHEN 'dec' THEN 12 WHEN 'december' THEN 12 END, 1) END AS m,
    CASE WHEN regexp_full_match(pub_day, '[0-9]+') THEN TRY_CAST(pub_day AS INT) ELSE 1 END AS dd
  FROM ranked WHERE rn = 1 AND operation = 'upsert'
),
current_citations AS (
  SELECT pmid AS source_id, {_uuid5('pmid')} AS record_id, title, doi, abstract_text, pub_year,
    CASE WHEN y >= 1 AND m >= 1 AND dd >= 1 THEN TRY(make_date(y, m, dd)) END AS publication_date,
    authors, mesh_terms, languages, raw_data, file_name, ingestion_ts
  FROM parts
),
knowledge AS (
  SELECT source_id, record_id, title, doi, abstract_text,
    CASE WHEN regexp_full_match(pub_year, '[0-9]+') THEN TRY_CAST(pub_year AS INT) END AS publication_year,
    publication_date, authors, mesh_terms, languages, file_name, ingestion_ts
  FROM current_citations
  WHERE abstract_text IS NOT NULL AND COALESCE(list_contains(languages, 'eng'), false)
),
author_elems AS (
  SELECT record_id, source_id, unnest(range(1, len(al) + 1)) AS author_rank, unnest(al) AS a
  FROM (SELECT record_id, source_id, from_json(authors::JSON, '["JSON"]') AS al FROM current_citations
        WHERE json_type(authors::JSON) = 'ARRAY')
),
authors_mart AS (
  SELECT record_id, source_id, author_rank::BIGINT AS author_rank,
    {_uuid5("COALESCE(last_name, '') || '|' || COALESCE(fore_name, '') || '|' || COALESCE(initials, '')")}
      AS author_id,
    last_name, fore_name, initials,
    CASE json_type(json_extract(a, '$.AffiliationInfo'))
      WHEN 'OBJECT' THEN json_extract_string(a, '$.AffiliationInfo.Affiliation')
      WHEN 'ARRAY' THEN json_extract_string(a, '$.AffiliationInfo[0].Affiliation') END AS affiliation
  FROM (SELECT *, json_extract_string(a, '$.LastName') AS last_name,
               json_extract_string(a, '$.ForeName') AS fore_name,
               json_extract_string(a, '$.Initials') AS initials FROM author_elems)
),
mesh_elems AS (
  SELECT record_id, source_id, unnest(from_json(mesh_terms::JSON, '["JSON"]')) AS h
  FROM current_citations WHERE json_type(mesh_terms::JSON) = 'ARRAY'
),
mesh_mart AS (
  SELECT record_id, source_id, {_uuid5('COALESCE(descriptor_ui, descriptor_name)')} AS mesh_id,
         descriptor_name, descriptor_ui, qualifier_json
  FROM (SELECT record_id, source_id,
               {_text_of("json_extract(h, '$.DescriptorName')")} AS descriptor_name,
               json_extract_string(h, '$.DescriptorName."@UI"') AS descriptor_ui,
               json_extract(h, '$.QualifierName')::VARCHAR AS qualifier_json
        FROM mesh_elems)
)
"""

CHANGE_LOG = CHANGE_LOG_SQL + "SELECT * FROM change_log"

EXPLODED_DELETES = CHANGE_LOG_SQL + """
SELECT file_name, record_index, ingestion_ts, pmid, operation FROM change_log WHERE operation = 'delete'"""

NULL_KEY_SUMMARY = CHANGE_LOG_SQL + """
SELECT feed, operation, count(pmid) AS kept, count(*) - count(pmid) AS dropped
FROM change_log GROUP BY feed, operation"""

LATEST_CHANGE_PER_PMID = CHANGE_LOG_SQL + """
SELECT pmid, operation, file_name, ingestion_ts, record_index, changes FROM (
  SELECT *, row_number() OVER (PARTITION BY pmid ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) rn,
         count(*) OVER (PARTITION BY pmid) AS changes
  FROM change_log WHERE pmid IS NOT NULL) WHERE rn = 1"""

CURRENT_CITATIONS = CURRENT_SQL_CTE + "SELECT * FROM current_citations"

RECORD_IDS = CHANGE_LOG_SQL + f"""
SELECT pmid, {_uuid5('pmid')} AS record_id FROM (SELECT DISTINCT pmid FROM change_log WHERE pmid IS NOT NULL)"""

KNOWLEDGE_MART = CURRENT_SQL_CTE + "SELECT * FROM knowledge"

CITATIONS_PER_YEAR = CURRENT_SQL_CTE + """
SELECT publication_year, count(*) AS citations FROM knowledge GROUP BY publication_year"""

AUTHORS_MART = CURRENT_SQL_CTE + "SELECT * FROM authors_mart"

MESH_MART = CURRENT_SQL_CTE + "SELECT * FROM mesh_mart"

CITATIONS_PER_LANGUAGE = CURRENT_SQL_CTE + """
SELECT language, count(*) AS citations, count(*) FILTER (WHERE abstract_text IS NOT NULL) AS with_abstract
FROM (SELECT DISTINCT source_id, abstract_text, unnest(languages) AS language FROM current_citations)
GROUP BY language"""

ABSTRACT_LENGTH_BY_YEAR = CURRENT_SQL_CTE + """
SELECT publication_year, count(*) AS citations, min(length(abstract_text))::INT AS min_chars,
       max(length(abstract_text))::INT AS max_chars, avg(length(abstract_text))::DOUBLE AS mean_chars,
       avg(len(regexp_extract_all(abstract_text, '\\S+')))::DOUBLE AS mean_words
FROM knowledge GROUP BY publication_year"""

TOP_MESH_DESCRIPTORS = CURRENT_SQL_CTE + """
SELECT (row_number() OVER (ORDER BY citations DESC, mesh_id))::INT AS rank, mesh_id, descriptor_name, citations
FROM (SELECT mesh_id, min(descriptor_name) AS descriptor_name, count(DISTINCT source_id) AS citations
      FROM mesh_mart WHERE mesh_id IS NOT NULL GROUP BY mesh_id)
ORDER BY citations DESC, mesh_id LIMIT 100"""

MESH_COOCCURRENCE = CURRENT_SQL_CTE + """,
pairs AS (SELECT DISTINCT source_id, mesh_id FROM mesh_mart WHERE mesh_id IS NOT NULL)
SELECT a.mesh_id AS mesh_id_a, b.mesh_id AS mesh_id_b, count(*) AS citations
FROM pairs a JOIN pairs b ON a.source_id = b.source_id AND a.mesh_id < b.mesh_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

AUTHOR_CITATION_COUNTS = CURRENT_SQL_CTE + """
SELECT author_id, count(DISTINCT source_id) AS citations, count(*) AS positions,
       count(DISTINCT source_id) FILTER (WHERE author_rank = 1) AS first_author,
       min(last_name) AS example_last_name
FROM authors_mart GROUP BY author_id"""

COAUTHOR_PAIRS = CURRENT_SQL_CTE + f""",
pairs AS (SELECT DISTINCT source_id, author_id FROM authors_mart WHERE author_id <> {_uuid5("'||'")})
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS citations
FROM pairs a JOIN pairs b ON a.source_id = b.source_id AND a.author_id < b.author_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

PMID_REVISION_HISTORY = CHANGE_LOG_SQL + """,
d AS (SELECT DISTINCT pmid, operation, file_name, ingestion_ts, record_index FROM change_log WHERE pmid IS NOT NULL),
w AS (SELECT pmid, operation FROM (SELECT *, row_number() OVER (PARTITION BY pmid
        ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) rn FROM d) WHERE rn = 1)
SELECT pmid, count(*) FILTER (WHERE d.operation = 'upsert') AS upserts,
       count(*) FILTER (WHERE d.operation = 'delete') AS deletes, count(DISTINCT file_name) AS files,
       min(file_name) AS first_file, max(file_name) AS last_file, any_value(w.operation) = 'upsert' AS live
FROM d JOIN w USING (pmid) GROUP BY pmid"""

DELETED_PMIDS = CHANGE_LOG_SQL + """,
w AS (SELECT pmid, operation, file_name FROM (SELECT *, row_number() OVER (PARTITION BY pmid
        ORDER BY file_name DESC, ingestion_ts DESC, record_index DESC) rn FROM change_log WHERE pmid IS NOT NULL)
      WHERE rn = 1)
SELECT w.pmid, w.file_name AS deleted_in, max(c.file_name) AS last_upsert_file
FROM w JOIN change_log c ON c.pmid = w.pmid AND c.operation = 'upsert'
WHERE w.operation = 'delete' GROUP BY w.pmid, w.file_name"""

ORPHAN_DELETES = CHANGE_LOG_SQL + """
SELECT pmid, count(*) AS deletes, min(file_name) AS first_file FROM change_log
WHERE operation = 'delete' AND pmid IS NOT NULL
  AND pmid NOT IN (SELECT pmid FROM change_log WHERE operation = 'upsert' AND pmid IS NOT NULL)
GROUP BY pmid"""

FILE_CHANGE_SUMMARY = CHANGE_LOG_SQL + """
SELECT feed, file_name, count(*) FILTER (WHERE operation = 'upsert') AS upserts,
       count(*) FILTER (WHERE operation = 'delete') AS deletes, count(*) - count(pmid) AS null_keys,
       count(DISTINCT pmid) AS distinct_pmids, min(ingestion_ts) AS first_load, max(ingestion_ts) AS last_load
FROM change_log GROUP BY feed, file_name"""

OUT_OF_ORDER_LOADS = """
WITH f AS (SELECT file_name, min(ingestion_ts) AS first_load FROM update_records GROUP BY file_name)
SELECT a.file_name, a.first_load, count(*) AS overtaken_by
FROM f a JOIN f b ON b.file_name > a.file_name AND b.first_load < a.first_load
GROUP BY a.file_name, a.first_load"""

RECORD_TYPE_COUNTS = """
SELECT 'baseline' AS feed, json_extract_string(raw_data::JSON, '$._record_type') AS record_type, count(*) AS records
FROM baseline_records GROUP BY 2
UNION ALL
SELECT 'updates', json_extract_string(raw_data::JSON, '$._record_type'), count(*) FROM update_records GROUP BY 2"""

SHARED_DOIS = CURRENT_SQL_CTE + """
SELECT doi, count(*) AS citations, list_sort(list(source_id)) AS source_ids
FROM current_citations WHERE doi IS NOT NULL GROUP BY doi HAVING count(*) >= 2"""

PUBLICATION_YEARS = CHANGE_LOG_SQL + """
SELECT pub_year, CASE WHEN regexp_full_match(pub_year, '[0-9]+') THEN TRY_CAST(pub_year AS INT) END
       AS publication_year
FROM (SELECT DISTINCT pub_year FROM change_log WHERE operation = 'upsert')"""

AUTHOR_AFFILIATIONS = CURRENT_SQL_CTE + """
SELECT author_id, affiliation, count(*) AS citations, min(y)::INT AS first_year, max(y)::INT AS last_year
FROM (SELECT a.author_id, a.affiliation, a.source_id,
             min(CASE WHEN regexp_full_match(c.pub_year, '[0-9]+') THEN TRY_CAST(c.pub_year AS INT) END) AS y
      FROM authors_mart a JOIN current_citations c USING (source_id)
      WHERE a.affiliation IS NOT NULL GROUP BY 1, 2, 3)
GROUP BY author_id, affiliation"""

DOI_OWNER_CHANGES = CHANGE_LOG_SQL.replace(
    "FROM update_records", "FROM (FROM update_records UNION ALL BY NAME FROM correction_records)") + """,
owners AS (
  SELECT doi, file_name, pmid FROM change_log WHERE operation = 'upsert' AND pmid IS NOT NULL AND doi IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY doi, file_name ORDER BY ingestion_ts DESC, record_index DESC, pmid DESC) = 1
),
chain AS (
  SELECT *, lag(file_name) OVER w AS previous_file, lag(pmid) OVER w AS previous_pmid
  FROM owners WINDOW w AS (PARTITION BY doi ORDER BY file_name)
)
SELECT doi, file_name, pmid, previous_file, previous_pmid FROM chain WHERE pmid <> previous_pmid"""
