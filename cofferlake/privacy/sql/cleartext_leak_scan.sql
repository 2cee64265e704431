WITH plain AS (
    SELECT DISTINCT token, unnest([raw_value, regexp_replace(raw_value, '^[[:space:]]+|[[:space:]]+$', '', 'g')]) AS v
    FROM value_tokens
), escaped AS (
    SELECT token, v, (to_json(v)::VARCHAR)[2:-2] AS in_json FROM plain
), forms AS (
    SELECT DISTINCT token, unnest([v, in_json, replace(v, '"', '""'), array_to_string([
        CASE WHEN unicode(c) < 127 THEN c
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024) END
        FOR c IN string_split(in_json, '')], '')]) AS form
    FROM escaped
), texts AS (
    SELECT 'payments' AS entity, payment_id AS record_key, remittance_reference AS free_text FROM payments
    UNION SELECT 'gl_transactions', gl_transaction_id, description FROM gl_transactions
), hits AS (
    SELECT free_text, token, form
    FROM (SELECT DISTINCT free_text FROM texts) JOIN forms ON strlen(form) >= 6 AND contains(free_text, form)
)
SELECT entity, record_key, token, max(strlen(form))::INT AS form_bytes FROM texts JOIN hits USING (free_text)
       GROUP BY ALL
