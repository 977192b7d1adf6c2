-- The uploads that are loaded when each is handled on arrival, in that order.
-- uses: load_once_ledger
SELECT file_id, row_number() OVER (ORDER BY uploaded_at, file_id) AS arrival
FROM load_once_ledger JOIN landing_files USING (file_id)
WHERE status = 'loaded'
