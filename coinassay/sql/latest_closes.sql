-- The closes of the last date, ranked by whole-dollar capitalisation.
-- uses: closes
SELECT *, CASE WHEN market_cap_usd IS NOT NULL THEN rank() OVER (ORDER BY market_cap_usd DESC NULLS LAST) END AS rank
FROM closes
WHERE date = (SELECT max(date) FROM closes)
