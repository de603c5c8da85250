-- First entry per account across valid id-map documents in load order.
WITH docs AS (
  SELECT doc_id, load_order,
         regexp_replace(regexp_replace(xml_text, '<!--.*?-->', '', 'gs'), '<\?.*?\?>', '', 'gs') AS x
  FROM station_map_docs
),
doc_parts AS (
  SELECT doc_id, load_order,
         lower(regexp_extract(x, '^\s*<([A-Za-z_][A-Za-z0-9_.:-]*)', 1)) AS root,
         regexp_extract(x, '(?s)^\s*<[^>]*>(.*)</[^>]*>\s*$', 1) AS inner_xml
  FROM docs
),
prop_lists AS (
  SELECT doc_id, load_order, root, inner_xml,
         regexp_extract_all(inner_xml, '(?is)<property\b[^>]*>(.*?)</property\s*>', 1) AS items
  FROM doc_parts
),
prop_idx AS (
  SELECT doc_id, load_order, items, unnest(range(1, len(items) + 1)) AS position FROM prop_lists
),
entries AS (
  SELECT doc_id, load_order, position,
         CASE WHEN regexp_matches(items[position], '(?i)<name\b')
              THEN regexp_extract(items[position], '(?is)<name\b[^>]*>(.*?)</name\s*>', 1) END AS account_id,
         CASE WHEN regexp_matches(items[position], '(?i)<value\b')
              THEN regexp_extract(items[position], '(?is)<value\b[^>]*>(.*?)</value\s*>', 1) END AS station_id
  FROM prop_idx
),
valid_docs AS (
  SELECT p.doc_id FROM prop_lists p
  WHERE p.root = 'configuration'
    AND NOT regexp_matches(regexp_replace(p.inner_xml, '(?is)<property\b[^>]*>.*?</property\s*>', '', 'g'), '<[A-Za-z]')
    AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.doc_id = p.doc_id
                    AND (e.account_id IS NULL OR e.station_id IS NULL))
),
id_map AS (
  SELECT account_id, station_id FROM (
    SELECT e.*, row_number() OVER (PARTITION BY account_id ORDER BY load_order, position) AS rn
    FROM entries e JOIN valid_docs USING (doc_id) WHERE account_id IS NOT NULL) WHERE rn = 1
),
ranked AS (
  SELECT e.*, row_number() OVER (PARTITION BY account_id ORDER BY load_order, position) AS rn,
         count(*) OVER (PARTITION BY account_id) AS entries,
         count(DISTINCT station_id) OVER (PARTITION BY account_id) AS stations
  FROM entries e JOIN valid_docs USING (doc_id) WHERE account_id IS NOT NULL
)
SELECT account_id, station_id, doc_id, CAST(position AS INTEGER) AS position,
       CAST(entries AS INTEGER) AS entries, CAST(stations AS INTEGER) AS stations
FROM ranked WHERE rn = 1
