WITH r AS (SELECT DISTINCT event_id, user_id, movie_id FROM rating_events),
c AS (SELECT movie_id, count(*) AS n FROM r GROUP BY movie_id),
top AS (SELECT movie_id FROM c ORDER BY n DESC, movie_id LIMIT 50),
um AS (SELECT user_id, movie_id, count(*) AS n FROM r
       WHERE movie_id IN (SELECT movie_id FROM top) GROUP BY user_id, movie_id),
w AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, CAST(sum(a.n * b.n) AS BIGINT) AS weight
      FROM um a JOIN um b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY 1, 2),
nodes AS (SELECT movie_id AS id, title AS name,
                 CAST(coalesce(list_position(genre_flags, '1'), 0) - 1 AS INTEGER) AS grp,
                 CAST(row_number() OVER (ORDER BY movie_id) - 1 AS INTEGER) AS node_index
          FROM movies WHERE movie_id IN (SELECT movie_id FROM top))
SELECT s.node_index AS source, t.node_index AS target, w.weight AS value,
       w.movie_a AS source_id, w.movie_b AS target_id, s.name AS source_name,
       t.name AS target_name, s.grp AS source_group, t.grp AS target_group
FROM w JOIN nodes s ON s.id = w.movie_a JOIN nodes t ON t.id = w.movie_b
