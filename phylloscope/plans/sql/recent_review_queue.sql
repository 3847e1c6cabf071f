-- The 25 newest pending flags with their file names.
WITH top AS (SELECT * FROM review_flags WHERE status = 'pending'
             ORDER BY created_at DESC NULLS LAST, review_id DESC LIMIT 25)
SELECT t.review_id, t.run_id, t.file_id, f.filename, t.reason, t.suggested_label, t.human_label,
       t.status, t.created_at, t.reviewed_at
FROM top t LEFT JOIN files f ON f.file_id = t.file_id
ORDER BY t.created_at DESC NULLS LAST, t.review_id DESC
