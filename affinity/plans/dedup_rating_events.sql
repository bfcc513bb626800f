SELECT event_id, any_value(user_id) AS user_id, any_value(movie_id) AS movie_id,
       first(rating ORDER BY received_at) AS rating, any_value(ts) AS ts, min(received_at) AS received_at,
       first(source ORDER BY received_at) AS source, CAST(count(*) AS INTEGER) AS n_deliveries
FROM rating_events GROUP BY event_id
