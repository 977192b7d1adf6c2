-- The uploads that the daily loads take, in the order in which they do.
-- uses: daily_outcomes
SELECT file_id, row_number() OVER (ORDER BY run_date, feed_order) AS arrival FROM daily_outcomes WHERE status = 'loaded'
