SELECT * FROM login_sessions
QUALIFY row_number() OVER (PARTITION BY login_session_id ORDER BY updated_at DESC, batch_id) = 1 AND NOT is_deleted
