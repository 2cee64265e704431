WITH batches AS (
    SELECT entity, batch_id, count(*) AS rows_read, count(*) FILTER (is_re_read) AS rows_re_read
    FROM (SELECT entity, batch_id, is_re_read FROM flagged_log_rows
          UNION ALL SELECT 'ref.' || ref_table, batch_id,
              batch_id > min(batch_id) OVER (PARTITION BY ref_table, code, updated_at)
                    FROM ref_codes)
    GROUP BY ALL
), streaks AS (
    SELECT * EXCLUDE (run), rows_re_read / rows_read AS "share",
           (count(*) FILTER (rows_re_read = rows_read) OVER (PARTITION BY entity, run ORDER BY batch_id))::INT
           AS full_streak
    FROM (SELECT *, count(*) FILTER (rows_re_read < rows_read) OVER (PARTITION BY entity ORDER BY batch_id) AS run
        FROM batches)
)
SELECT *, if(full_streak > 7, 'warn', 'info') AS severity FROM streaks
