-- uses: closes
SELECT today.coin_id, today.date, today.total_volume AS volume_usd, median(past.total_volume) AS usual_volume_usd,
       count(*) AS history_days, today.total_volume / median(past.total_volume) AS spike_ratio
FROM closes today
JOIN closes past ON past.coin_id = today.coin_id AND past.date BETWEEN today.date - 14 AND today.date - 1
WHERE today.total_volume > 0 AND past.total_volume > 0
GROUP BY today.coin_id, today.date, today.total_volume
HAVING count(*) >= 5 AND today.total_volume > 3 * median(past.total_volume)
