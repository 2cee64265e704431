WITH parents AS (
    SELECT *, row_number() OVER w AS n,
           if(count(*) FILTER (NOT is_deleted) OVER w = 1, TIMESTAMPTZ '1900-01-01 00:00:00+00', updated_at) AS opens,
           coalesce(lead(updated_at) OVER w, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS closes
    FROM observed_loan_applications
    WINDOW w AS (PARTITION BY loan_application_id ORDER BY updated_at) QUALIFY NOT is_deleted
), elements AS (
    SELECT *, (row_number() OVER (PARTITION BY loan_application_id, n, element.installment_number ORDER BY place))::INT
        AS occurrence
    FROM (SELECT *, generate_subscripts(installments, 1) AS place, unnest(installments) AS element FROM parents)
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY loan_application_id, occurrence, element ORDER BY n) AS run
    FROM elements
)
SELECT loan_application_id, element.installment_number, occurrence, min(opens) AS valid_from, max(closes) AS valid_to,
       year(max(closes)) = 9999 AS is_current,
       element.due_date, element.due_amount, element.paid_amount, element.paid_at
FROM runs GROUP BY loan_application_id, occurrence, element, run
