WITH e AS (SELECT event_id, any_value(movie_id) AS movie_id, any_value(ts) AS ts,
                  min(received_at) AS first_received
           FROM rating_events GROUP BY event_id),
c AS (SELECT *, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts - (ts % 3600)) AS window_start,
             first_received > TIMESTAMP '1970-01-01 00:00:00' + to_seconds(ts + 86400) AS late
      FROM e),
late AS (SELECT window_start, count(*) AS n_late FROM c WHERE late GROUP BY window_start)
SELECT c.window_start, c.movie_id, count(*) AS n_ratings, coalesce(any_value(late.n_late), 0) AS n_late
FROM c LEFT JOIN late USING (window_start) WHERE NOT c.late GROUP BY c.window_start, c.movie_id
