-- The first and the last accepted file of each branch.
-- uses: form101_file_check
SELECT branch_no, min(revision) AS first_revision, max(revision) AS last_revision
FROM form101_file_check WHERE status = 'accepted' GROUP BY ALL
