-- uses: listings
WITH RECURSIVE carried AS (SELECT DISTINCT coin_id, symbol FROM listings),
reached AS (
    SELECT coin_id, coin_id AS other FROM carried
    UNION
    SELECT reached.coin_id, b.coin_id
    FROM reached JOIN carried a ON a.coin_id = reached.other JOIN carried b ON b.symbol = a.symbol
)
SELECT reached.coin_id, min(other) AS group_id, count(DISTINCT other) AS group_coins,
       count(DISTINCT symbol) AS group_symbols
FROM reached JOIN carried ON carried.coin_id = reached.other
GROUP BY reached.coin_id
