-- Reader kind of each upload and its first-sheet cells.
SELECT r.request_id, r.file_name,
       CASE WHEN position('.' IN r.file_name) > 0 AND split_part(r.file_name, '.', -1) IN ('xlsx', 'xls')
            THEN split_part(r.file_name, '.', -1) END AS kind,
       (SELECT count(*) FROM workbook_cells c WHERE c.request_id = r.request_id AND c.sheet_index = 0) AS cells
FROM meter_requests r WHERE r.channel IN ('xlsx', 'xls')
