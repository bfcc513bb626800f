WITH v AS (SELECT event_id, user_id, movie_id, rating, ts, source, count(*) AS n
           FROM rating_events GROUP BY ALL),
e AS (SELECT event_id, sum(n) AS n_deliveries, count(*) AS n_versions,
             count(DISTINCT coalesce(CAST(rating AS VARCHAR), 'null')) AS n_ratings,
             count(DISTINCT coalesce(source, chr(0) || 'null')) AS n_sources
      FROM v GROUP BY event_id)
SELECT event_id, CAST(n_deliveries AS BIGINT) AS n_deliveries, n_versions,
       n_ratings > 1 AS rating_differs, n_sources > 1 AS source_differs
FROM e WHERE n_versions > 1
