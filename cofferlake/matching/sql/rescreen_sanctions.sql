WITH versions AS (
    SELECT publisher_version, row_number() OVER (ORDER BY published_at, publisher_version) AS n
    FROM (SELECT DISTINCT publisher_version, published_at FROM ingest_sanctions_list)
), matches AS (
    SELECT n, token, entity_id, score
    FROM matches_of_every_list_version JOIN versions USING (publisher_version) ANTI JOIN erase_subjects USING (token)
), dealings AS (
    SELECT token, count(*) AS payments
    FROM current_payments JOIN value_tokens ON raw_value = counterparty_name GROUP BY ALL
)
SELECT publisher_version, token, entity_id,
       CASE WHEN previous_score IS NULL THEN 'new' WHEN score IS NULL THEN 'cleared' ELSE 'rescored' END AS change,
       score, previous_score, payments
FROM matches FULL JOIN (SELECT n + 1 AS n, token, entity_id, score AS previous_score FROM matches)
    USING (n, token, entity_id)
JOIN versions USING (n) JOIN dealings USING (token)
WHERE score IS DISTINCT FROM previous_score
