WITH f AS (
  SELECT file_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''),
                                         '[ \t\n\x0B\f\r]+') END AS fields
  FROM rating_lines),
t AS (
  SELECT file_name, line_no, len(fields) = 4 AS count_ok,
         CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]+') THEN TRY_CAST(fields[1] AS INTEGER) END AS u,
         CASE WHEN regexp_full_match(fields[2], '[+-]?[0-9]+') THEN TRY_CAST(fields[2] AS INTEGER) END AS m,
         CASE WHEN regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(fields[3] AS FLOAT) END AS r,
         CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+') THEN TRY_CAST(fields[4] AS BIGINT) END AS ts
  FROM f),
e AS (
  SELECT *, CASE WHEN NOT count_ok THEN 'field_count'
                 WHEN u IS NULL OR m IS NULL OR r IS NULL OR ts IS NULL THEN 'bad_number' END AS error
  FROM t)
SELECT file_name, line_no,
       CASE WHEN error IS NULL THEN u END AS user_id,
       CASE WHEN error IS NULL THEN m END AS movie_id,
       CASE WHEN error IS NULL THEN r END AS rating,
       CASE WHEN error IS NULL THEN ts END AS ts,
       error
FROM e
