-- uses: priced_quotes
WITH RECURSIVE usable AS (
    SELECT listed.symbol, base_asset, quote_asset, exchange_price_usd AS price
    FROM exchange_pairs listed JOIN priced_quotes ON pair = listed.symbol
    WHERE pair_status = 'TRADING'
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
), links AS (
    SELECT symbol, base_asset AS asset, quote_asset AS neighbour, price AS rate FROM usable
    UNION ALL SELECT symbol, quote_asset, base_asset, 1 / price FROM usable
), routes (asset, hops, via_symbol, price_usdt) USING KEY (asset) AS (
    SELECT 'USDT', 0, CAST(NULL AS VARCHAR), CAST(1 AS DOUBLE)
    UNION ALL
    SELECT links.asset, min(hops) + 1, min(symbol), arg_min(price_usdt * rate, symbol)
    FROM routes JOIN links ON links.neighbour = routes.asset
    WHERE links.asset NOT IN (SELECT asset FROM recurring.routes)
    GROUP BY links.asset
)
SELECT *
FROM (SELECT base_asset AS asset FROM exchange_pairs UNION SELECT quote_asset FROM exchange_pairs)
LEFT JOIN routes USING (asset)
