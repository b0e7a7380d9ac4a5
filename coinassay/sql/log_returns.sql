-- Every close with its logarithmic return over the calendar day before, if there is one.
-- uses: closes
SELECT today.coin_id, today.date, today.price_usd, ln(today.price_usd / yesterday.price_usd) AS log_return
FROM closes today
LEFT JOIN closes yesterday ON yesterday.coin_id = today.coin_id AND yesterday.date = today.date - 1
