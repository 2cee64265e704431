SELECT ref_table, batch_id, count(*) AS rows_read, count(DISTINCT code) AS rows_landed,
       count(*) - count(DISTINCT code) AS rows_quarantined,
       max(max(updated_at)) OVER (PARTITION BY ref_table ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING
       AND 1 PRECEDING)
           - INTERVAL 15 MINUTE AS watermark_from,
       max(updated_at) AS watermark_to
FROM ref_codes GROUP BY ref_table, batch_id
