-- Each coin's last priced listing of every date.
-- uses: priced_listings
SELECT * FROM priced_listings
QUALIFY row_number() OVER (PARTITION BY coin_id, date ORDER BY ingestion_timestamp DESC, record_id DESC) = 1
