SELECT movie_id, count(DISTINCT event_id) AS n_ratings, max(received_at) AS last_received_at
FROM rating_events GROUP BY movie_id
