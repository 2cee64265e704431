SELECT mart, category, "month", count(*) AS records, max(alike) AS commonest, count(DISTINCT customer_id) AS persons,
       persons >= 5 AND 100 * commonest <= 90 * records AS is_safe, commonest = records AS is_disclosed
FROM (SELECT *, count("value") OVER (PARTITION BY mart, category, "month", "value") AS alike FROM sensitive_records)
GROUP BY mart, category, "month"
