-- Walks through the fit snapshots one at a time, remembering the versions and bodies that have landed.
WITH RECURSIVE fit AS (
    SELECT payload_id, received_at, md5(body) AS digest, ix ->> 'version' AS publisher_version,
           try_cast(ix ->> 'last_export' AS TIMESTAMPTZ) AS published_at,
           row_number() OVER (ORDER BY received_at, payload_id) AS n
    FROM (SELECT *, try_cast(index_body AS JSON) AS ix FROM source_payloads WHERE kind = 'sanctions')
    WHERE body IS NOT NULL AND publisher_version IS NOT NULL AND (ix ->> 'resources') IS NOT NULL
      AND published_at IS NOT NULL AND (ix ->> 'last_export') LIKE '____-__-__T__:__%'
      AND payload_id NOT IN (SELECT payload_id FROM feed_shape_drift WHERE is_breaking)
), walk(n, taken, lands) AS (
    SELECT 0::BIGINT, []::VARCHAR[], false
    UNION ALL
    SELECT fit.n, if(list_has_any(taken, [digest, publisher_version]), taken, taken || [digest, publisher_version]),
           NOT list_has_any(taken, [digest, publisher_version])
    FROM walk JOIN fit ON fit.n = walk.n + 1
)
SELECT fit.* FROM fit JOIN walk USING (n) WHERE lands
