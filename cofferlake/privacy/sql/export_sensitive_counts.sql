WITH dated AS (
    SELECT *, date_trunc('year', "month")::DATE AS y, date_trunc('quarter', "month")::DATE AS q,
           "month" AS m, (mart, category) AS c
    FROM sensitive_records
), counted AS (
    SELECT *, count("value") OVER (PARTITION BY c, "value") AS in_all,
           count("value") OVER (PARTITION BY c, "value", y) AS in_year,
           count("value") OVER (PARTITION BY c, "value", q) AS in_quarter,
           count("value") OVER (PARTITION BY c, "value", m) AS in_month
    FROM dated
), judged AS (
    SELECT *,
           count(DISTINCT customer_id) OVER wa >= 5 AND 10 * max(in_all) OVER wa <= 9 * count(*) OVER wa AS safe_a,
           count(DISTINCT customer_id) OVER wy >= 5 AND 10 * max(in_year) OVER wy <= 9 * count(*) OVER wy AS safe_y,
           count(DISTINCT customer_id) OVER wq >= 5 AND 10 * max(in_quarter) OVER wq <= 9 * count(*) OVER wq AS safe_q,
           count(DISTINCT customer_id) OVER wm >= 5 AND 10 * max(in_month) OVER wm <= 9 * count(*) OVER wm AS safe_m
    FROM counted
    WINDOW wa AS (PARTITION BY c), wy AS (PARTITION BY c, y), wq AS (PARTITION BY c, q), wm AS (PARTITION BY c, m)
), placed AS (
    SELECT *, CASE WHEN NOT bool_and(safe_y) OVER (PARTITION BY c) THEN 'all'
                   WHEN NOT bool_and(safe_q) OVER (PARTITION BY c, y) THEN 'year'
                   WHEN NOT bool_and(safe_m) OVER (PARTITION BY c, q) THEN 'quarter' ELSE 'month' END AS period
    FROM judged
)
SELECT mart, category, period,
       CASE period WHEN 'year' THEN y WHEN 'quarter' THEN q WHEN 'month' THEN m END AS period_start,
       if(safe_a, placed."value", NULL) AS "value", NOT safe_a AS is_withheld, count(*) AS records
FROM placed GROUP BY ALL
