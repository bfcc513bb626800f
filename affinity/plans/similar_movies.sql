WITH r AS (SELECT DISTINCT user_id, movie_id FROM rating_events),
n AS (SELECT movie_id, count(*) AS raters FROM r GROUP BY movie_id),
s AS (SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_shared
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
j AS (SELECT s.*, n_shared / (a.raters + b.raters - n_shared)::DOUBLE AS similarity
      FROM s JOIN n a ON a.movie_id = s.movie_id JOIN n b ON b.movie_id = s.similar_id)
SELECT movie_id, row_number() OVER w AS rank, similar_id, n_shared, similarity FROM j
WINDOW w AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)
QUALIFY rank <= 10
