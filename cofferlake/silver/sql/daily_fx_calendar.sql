WITH last_fact AS (
    SELECT greatest((SELECT max(booked_at) FROM current_transactions),
           (SELECT max(initiated_at) FROM current_payments))::DATE AS d
), days AS (
    SELECT currency_code, unnest(generate_series(min(rate_date), greatest(max(rate_date), max(d)),
           INTERVAL 1 DAY))::DATE AS calendar_date
    FROM published_fx_rates, last_fact GROUP BY currency_code
)
SELECT d.currency_code, calendar_date, rate AS fx_rate, rate_date AS fx_rate_date, published_at AS fx_published_at,
       rate_date <> calendar_date AS fx_is_carried, is_latest_publication
       AND day_end > next_published_at AS fx_is_provisional
FROM (SELECT *, timezone('UTC', calendar_date + TIME '23:59:59') AS day_end FROM days) d
ASOF JOIN published_fx_rates r ON r.currency_code = d.currency_code AND day_end >= published_at
