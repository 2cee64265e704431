SELECT login_session_id, started_at, ended_at, channel_code, login_outcome_code, started_at AS instant,
       customer_id AS customer
FROM current_login_sessions
