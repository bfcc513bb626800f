WITH r AS (SELECT event_id, first(source ORDER BY received_at) AS source,
                  first(rating ORDER BY received_at) AS rating FROM rating_events GROUP BY event_id)
SELECT source, rating, count(*) AS n FROM r GROUP BY source, rating
