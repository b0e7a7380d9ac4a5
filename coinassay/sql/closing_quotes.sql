-- Each symbol's last quote of every date.
-- uses: priced_quotes
SELECT * FROM priced_quotes
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
