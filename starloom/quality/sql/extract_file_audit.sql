SELECT landed.file_id, min(landed.layout) AS layout, count(parsed.line_id) AS data_lines,
       count(*) FILTER (fault = 'bad_form') AS bad_form,
       count(*) FILTER (fault = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (fault = 'too_long') AS too_long,
       count(*) FILTER (fault IS NULL AND is_short) AS short_lines,
       min(landed.line_no) FILTER (fault IS NOT NULL) AS first_broken_line_no,
       count(fault) = 0 AS intact
FROM landing_lines AS landed LEFT JOIN data_lines AS parsed ON parsed.line_id = landed.line_id
GROUP BY landed.file_id
