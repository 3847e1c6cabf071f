-- Pending flags with file name and each matching prediction's class and confidence.
SELECT r.review_id, r.run_id, r.file_id, f.filename, p.predicted_class, p.confidence, r.reason,
       r.suggested_label, r.human_label, r.status, r.created_at, r.reviewed_at
FROM review_flags r
LEFT JOIN files f ON f.file_id = r.file_id
LEFT JOIN predictions p ON p.file_id = r.file_id AND p.run_id = r.run_id
WHERE r.status = 'pending'
