-- Winning request and position per (period, row_key).
WITH req AS (
  SELECT request_id, received_at, tag_flag, time_type,
         CASE lower(tag_flag) WHEN 'curkwhrec' THEN 'power' WHEN 'totalvaporflow' THEN 'steam' END AS measure
  FROM meter_requests WHERE channel = 'json'
),
rd AS (
  SELECT DISTINCT ON (request_id, seq) request_id, seq, meter_id, tag, sample_time, value
  FROM meter_readings
),
jr AS (
  SELECT rd.*, req.received_at, req.tag_flag, req.time_type, req.measure
  FROM rd JOIN req USING (request_id)
),
docs AS (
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
power AS (
  SELECT request_id, received_at, time_type, meter_id AS account_id, sample_time,
         min(seq) AS seq, arg_min_null(tag, seq) AS tag,
         CAST(sum(CAST(coalesce(value, 0) AS DECIMAL(28,6))) AS DOUBLE) AS value,
         count(*) AS readings
  FROM jr
  WHERE measure = 'power' AND meter_id IS NOT NULL AND sample_time IS NOT NULL
    AND (value IS NULL OR isfinite(value))
  GROUP BY request_id, received_at, time_type, meter_id, sample_time
),
dispatch AS (
  SELECT p.request_id, p.received_at, p.seq, 'power' AS measure, p.time_type AS period,
         m.station_id AS id, p.tag, p.sample_time, p.value
  FROM power p LEFT JOIN id_map m ON p.account_id = m.account_id
  UNION ALL
  SELECT request_id, received_at, seq, 'steam', time_type, meter_id, tag, sample_time, coalesce(value, 0)
  FROM jr WHERE measure = 'steam'
),
keyed AS (
  SELECT *, id || '|' || tag || '|' || CAST(9999999999999 - CAST(epoch(try_strptime(regexp_extract(sample_time, '^(\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2})', 1), '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS VARCHAR) AS row_key,
         CASE WHEN tag = 'GEN.P' THEN 'kW'
            WHEN tag IN ('GEN.CurkWhRec', 'GEN.kWh', 'GEN.CurkWhRecFee1', 'GEN.CurkWhRecFee2', 'GEN.CurkWhRecFee4') THEN 'kW·h' END AS unit,
         CASE WHEN isfinite(value) THEN CAST(CAST(value AS DECIMAL(28,6)) AS DOUBLE) END AS value1
  FROM dispatch WHERE period IN ('day', 'month')
),
complete AS (
  SELECT * FROM keyed
  WHERE row_key IS NOT NULL AND id IS NOT NULL AND sample_time IS NOT NULL AND tag IS NOT NULL
    AND value1 IS NOT NULL AND unit IS NOT NULL
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY period, row_key
                                 ORDER BY received_at DESC, request_id DESC, seq DESC) AS rn,
              count(*) OVER (PARTITION BY period, row_key) AS candidates
    FROM complete) WHERE rn = 1
)
SELECT period, row_key, request_id, CAST(seq AS INTEGER) AS seq, candidates FROM winners
