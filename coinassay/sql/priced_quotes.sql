-- The ticker polls with a usable price, each record once.
-- uses: ticker_polls
SELECT DISTINCT * FROM ticker_polls WHERE exchange_price_usd > 0
