WITH p AS (SELECT DISTINCT ON (point_id) * FROM feature_points)
SELECT point_id, f0, f1, f2, f3, f4, f5 FROM p
ORDER BY ('0x' || substr(md5(concat_ws('|', 42, point_id)), 1, 8))::BIGINT, point_id
LIMIT 1000
