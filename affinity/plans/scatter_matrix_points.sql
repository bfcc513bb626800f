WITH p AS (SELECT DISTINCT ON (point_id) * FROM feature_points),
s AS (SELECT * FROM p
      ORDER BY ('0x' || substr(md5(concat_ws('|', 42, point_id)), 1, 8))::BIGINT, point_id
      LIMIT 1000),
v AS (SELECT point_id, unnest(['f0', 'f1', 'f2', 'f3', 'f4', 'f5']) AS name,
             unnest([f0, f1, f2, f3, f4, f5]) AS x FROM s),
ok AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x))
SELECT a.point_id, a.name AS x_name, b.name AS y_name, a.x AS x, b.x AS y
FROM ok a JOIN ok b ON a.point_id = b.point_id AND a.name <> b.name
