-- The closes whose next day is known, and which of them are held out.
-- uses: closes
SELECT today.coin_id, today.date, if(dense_rank() OVER (ORDER BY today.date DESC) <= 7, 'test', 'train') AS split,
       tomorrow.change_24h > 0 AS went_up
FROM closes today JOIN closes tomorrow ON tomorrow.coin_id = today.coin_id AND tomorrow.date = today.date + 1
WHERE tomorrow.change_24h IS NOT NULL
