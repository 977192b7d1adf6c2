-- The uploads that the daily loads take, without those of the day that is undone.
-- uses: daily_loaded_uploads
SELECT * FROM daily_loaded_uploads
WHERE file_id NOT IN (SELECT file_id FROM daily_outcomes WHERE status = 'loaded' AND run_date = DATE '2025-04-01')
