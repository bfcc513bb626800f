SELECT movie_id, count(DISTINCT event_id) AS n_ratings, max(ts) AS last_ts
FROM rating_events GROUP BY movie_id
