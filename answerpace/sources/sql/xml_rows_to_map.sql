SELECT dump_name, line_id, CAST(count(attr_name) AS INTEGER) AS attr_count,
       coalesce(string_agg(attr_name || '="' || attr_value || '"', ' ' ORDER BY attr_name), '')
           AS attrs
FROM dump_lines LEFT JOIN attributes USING (dump_name, line_id)
WHERE is_row
GROUP BY dump_name, line_id
