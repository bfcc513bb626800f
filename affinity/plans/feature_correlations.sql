WITH p AS (SELECT DISTINCT ON (point_id) * FROM feature_points),
v AS (SELECT point_id, unnest(['f0', 'f1', 'f2', 'f3', 'f4', 'f5']) AS name,
             unnest([f0, f1, f2, f3, f4, f5]) AS x FROM p),
ok AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x))
SELECT a.name AS x_name, b.name AS y_name, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(a.x) > 0 AND var_samp(b.x) > 0
            THEN corr(a.x, b.x) END AS corr
FROM ok a JOIN ok b ON a.point_id = b.point_id AND a.name < b.name
GROUP BY 1, 2
