WITH r AS (SELECT event_id, any_value(user_id) AS user_id, any_value(movie_id) AS movie_id,
                  first(rating ORDER BY received_at) IS NULL AS null_rating
           FROM rating_events GROUP BY event_id)
SELECT (SELECT count(*) FROM rating_events) AS n_rows,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies,
       CAST(sum(CASE WHEN null_rating THEN 1 ELSE 0 END) AS BIGINT) AS n_null_ratings
FROM r
