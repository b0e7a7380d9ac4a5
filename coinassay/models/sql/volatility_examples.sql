-- The daily ranges whose next day is known, and which of them are held out.
-- uses: priced_quotes
WITH days AS (
    SELECT symbol, date, (high_24h - low_24h) / low_24h * 100 AS volatility_pct
    FROM priced_quotes
    WHERE high_24h >= low_24h AND low_24h > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
)
SELECT today.symbol, today.date, if(dense_rank() OVER (ORDER BY today.date DESC) <= 7, 'test', 'train') AS split,
       today.volatility_pct, tomorrow.volatility_pct AS next_volatility_pct
FROM days today JOIN days tomorrow ON tomorrow.symbol = today.symbol AND tomorrow.date = today.date + 1
