WITH t AS (SELECT unnest(regexp_split_to_array(line, '[ \t\n\r\f]+')) AS word FROM text_lines)
SELECT word, count(*) AS n FROM t WHERE word <> '' GROUP BY word
