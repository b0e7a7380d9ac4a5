-- uses: hourly_pair_prices
SELECT * FROM (
    SELECT symbol, own.hour_start, base_asset, quote_asset, own.price AS direct_price,
           base.price / quote.price AS implied_price,
           (own.price - base.price / quote.price) / own.price * 100 AS gap_pct
    FROM exchange_pairs
    JOIN hourly_pair_prices own ON own.pair = symbol
    JOIN hourly_pair_prices base ON base.pair = base_asset || 'USDT' AND base.hour_start = own.hour_start
    JOIN hourly_pair_prices quote ON quote.pair = quote_asset || 'USDT' AND quote.hour_start = own.hour_start
    WHERE base_asset <> 'USDT' AND quote_asset <> 'USDT'
)
WHERE abs(gap_pct) > 0.5
