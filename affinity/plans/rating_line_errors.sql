WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]+') END AS fields
  FROM rating_lines),
e AS (
  SELECT file_name, line_no,
         CASE WHEN len(fields) <> 4 THEN 'field_count'
              WHEN NOT regexp_full_match(fields[1], '[+-]?[0-9]+') OR TRY_CAST(fields[1] AS INTEGER) IS NULL
                OR NOT regexp_full_match(fields[2], '[+-]?[0-9]+') OR TRY_CAST(fields[2] AS INTEGER) IS NULL
                OR NOT regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR NOT regexp_full_match(fields[4], '[+-]?[0-9]+') OR TRY_CAST(fields[4] AS BIGINT) IS NULL
              THEN 'bad_number' END AS error
  FROM f),
totals AS (SELECT file_name, count(*) AS n_file_lines FROM rating_lines GROUP BY file_name)
SELECT file_name, error, count(*) AS n_lines, min(line_no) AS first_line_no,
       any_value(n_file_lines) AS n_file_lines
FROM e JOIN totals USING (file_name) WHERE error IS NOT NULL GROUP BY file_name, error
