SELECT * FROM governance_feed
WHERE ingested_at >= TIMESTAMPTZ '2025-02-10 06:00:00+00' AND ingested_at < TIMESTAMPTZ '2025-02-17 18:00:00+00'
