-- Unit of each tag seen, with its reading count.
WITH rd AS (SELECT DISTINCT ON (request_id, seq) request_id, seq, tag FROM meter_readings)
SELECT tag, CASE WHEN tag = 'GEN.P' THEN 'kW'
            WHEN tag IN ('GEN.CurkWhRec', 'GEN.kWh', 'GEN.CurkWhRecFee1', 'GEN.CurkWhRecFee2', 'GEN.CurkWhRecFee4') THEN 'kW·h' END AS unit, count(*) AS readings
FROM rd WHERE tag IS NOT NULL GROUP BY tag
