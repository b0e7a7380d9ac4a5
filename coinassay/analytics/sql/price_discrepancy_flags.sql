-- uses: hourly_comparisons
SELECT *, if(price_diff_pct > 0, 'exchange', 'listing') AS cheaper_on
FROM hourly_comparisons
WHERE abs(price_diff_pct) > 1
