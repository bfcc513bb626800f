WITH r AS (SELECT DISTINCT event_id, movie_id, ts FROM rating_events
           WHERE movie_id NOT IN (SELECT movie_id FROM movies))
SELECT movie_id, count(*) AS n_ratings, min(ts) AS first_ts, max(ts) AS last_ts
FROM r GROUP BY movie_id
