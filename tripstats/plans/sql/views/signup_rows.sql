-- The sign-up lines that have as many fields as their file's header, with that header.
SELECT l.file_name, l.line_no, l.cells, h.fields AS header
FROM csv_fields l
JOIN csv_fields h USING (delivery, file_name)
WHERE delivery = 'signups' AND h.line_no = 1 AND l.line_no <> 1 AND len(l.fields) = len(h.fields)
