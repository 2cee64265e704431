WITH scored AS (
    SELECT ours.name AS raw_value, listed.name, count(*) / (min(ours.size) + min(listed.size) - count(*)) AS similarity
    FROM name_trigrams ours JOIN name_trigrams listed USING (gram)
    WHERE ours.name IN (SELECT counterparty_name FROM current_payments)
      AND listed.name IN (SELECT name FROM sanctions_names)
    GROUP BY ALL
)
SELECT token, entity_id, publisher_version, max(similarity) AS score
FROM scored JOIN value_tokens USING (raw_value) JOIN sanctions_names USING (name) WHERE similarity >= 0.55 GROUP BY ALL
