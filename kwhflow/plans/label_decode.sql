-- Flag and period of form and upload requests, from their labels.
SELECT request_id,
       CASE tag_flag WHEN 'POWER' THEN 'CurkWhRec' WHEN '电量' THEN 'CurkWhRec'
                     WHEN 'STEAM' THEN 'TotalVaporFlow' WHEN '蒸汽' THEN 'TotalVaporFlow' END AS flag,
       CASE time_type WHEN 'DAY' THEN 'day' WHEN '日' THEN 'day'
                      WHEN 'MONTH' THEN 'month' WHEN '月' THEN 'month' END AS period
FROM meter_requests WHERE channel IN ('form', 'xlsx', 'xls')
