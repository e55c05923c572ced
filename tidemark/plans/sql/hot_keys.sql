-- The ten policies with most change rows and their share of all rows.
WITH per AS (SELECT id, count(*) AS changes FROM pa_policy WHERE id IS NOT NULL GROUP BY id),
ranked AS (SELECT *, row_number() OVER (ORDER BY changes DESC, id) AS rank FROM per)
SELECT CAST(rank AS INTEGER) AS rank, id, changes, changes / (SELECT count(*) FROM pa_policy) AS share
FROM ranked WHERE rank <= 10
