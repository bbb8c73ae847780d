-- The first row of each session.
-- uses: typed_session_rows
SELECT * EXCLUDE (row_no)
FROM typed_session_rows
QUALIFY row_no = min(row_no) OVER (PARTITION BY session_id)
