WITH p AS (SELECT DISTINCT ON (point_id) * FROM feature_points),
v AS (SELECT unnest(['f0', 'f1', 'f2', 'f3', 'f4', 'f5']) AS feature,
             unnest([f0, f1, f2, f3, f4, f5]) AS x FROM p)
SELECT feature,
       count(*) FILTER (WHERE x IS NOT NULL AND NOT isnan(x)) AS n,
       count(*) FILTER (WHERE x IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(x)) AS n_nan,
       avg(x) FILTER (WHERE NOT isnan(x)) AS mean,
       stddev_samp(x) FILTER (WHERE NOT isnan(x)) AS stddev,
       min(x) FILTER (WHERE NOT isnan(x)) AS min,
       max(x) FILTER (WHERE NOT isnan(x)) AS max
FROM v GROUP BY feature
