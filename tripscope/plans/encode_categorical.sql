-- Index of every distinct flag by 2016-02 frequency; NULL and unseen values share the next index.
WITH b AS (SELECT store_and_fwd_flag AS f, count(*) AS n FROM legacy_trips
           WHERE file_month = '2016-02' AND store_and_fwd_flag IS NOT NULL GROUP BY ALL),
i AS (SELECT f, row_number() OVER (ORDER BY n DESC, f) - 1 AS idx FROM b),
v AS (SELECT DISTINCT store_and_fwd_flag FROM legacy_trips)
SELECT v.store_and_fwd_flag, CAST(coalesce(i.idx, (SELECT count(*) FROM b)) AS DOUBLE) AS flag_index
FROM v LEFT JOIN i ON v.store_and_fwd_flag = i.f
