WITH r AS (SELECT DISTINCT event_id, user_id, movie_id FROM rating_events)
SELECT user_id, list_sort(list(movie_id)) AS movie_ids, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies
FROM r GROUP BY user_id
