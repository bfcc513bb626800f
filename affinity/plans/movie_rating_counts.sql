WITH r AS (SELECT DISTINCT event_id, user_id, movie_id FROM rating_events)
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM r GROUP BY movie_id
