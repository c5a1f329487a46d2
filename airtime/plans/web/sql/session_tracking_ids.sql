-- uses: tracked_reports
SELECT activity_session_id, created_time, tracking_id, tracking_type FROM tracked_reports
