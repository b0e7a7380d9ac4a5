-- uses: listings
SELECT date, count(*) AS row_count, count(DISTINCT coin_id) AS coins, count(*) FILTER (second_load) AS added_rows,
       bool_or(second_load) AS rewritten
FROM (SELECT *, landed_at >= max(date) OVER () AS second_load FROM listings)
WHERE price_usd > 0
GROUP BY date
