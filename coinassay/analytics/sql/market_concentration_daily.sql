-- uses: closes
WITH shares AS (
    SELECT date, market_cap / sum(market_cap) OVER (PARTITION BY date) AS share, row_number() OVER largest AS place,
           sum(market_cap) OVER largest / sum(market_cap) OVER (PARTITION BY date) AS reached
    FROM closes
    WHERE market_cap > 0
    WINDOW largest AS (PARTITION BY date ORDER BY market_cap DESC, coin_id)
)
SELECT date, count(*) AS coins, 100 * max(share) AS largest_share_pct,
       100 * sum(share) FILTER (place <= 10) AS ten_largest_share_pct, sum(share * share) AS herfindahl,
       min(place) FILTER (reached >= 0.9 - 1e-12) AS coins_for_90_pct
FROM shares
GROUP BY date
