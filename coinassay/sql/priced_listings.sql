-- The listings with a usable price, each record once.
-- uses: listings
SELECT DISTINCT * FROM listings WHERE price_usd > 0
