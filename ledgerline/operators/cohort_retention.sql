-- Monthly retention of customers grouped by the UTC month of their first order.
WITH o AS (
    SELECT created_at, regexp_replace(phone_key, '[^0-9]', '', 'g') AS d
    FROM crm_orders WHERE created_at IS NOT NULL
), c AS (
    SELECT CASE WHEN length(d) = 11 AND d LIKE '8%' THEN '7' || substr(d, 2) ELSE d END AS customer,
           CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month
    FROM o WHERE length(d) > 0
), m AS (
    SELECT DISTINCT customer, month, min(month) OVER (PARTITION BY customer) AS cohort FROM c
), a AS (
    SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
           count(*) AS active
    FROM m GROUP BY 1, 2
), s AS (
    SELECT cohort, count(DISTINCT customer) AS cohort_size FROM m GROUP BY 1
)
SELECT a.cohort, a.months_since, s.cohort_size, a.active, a.active / s.cohort_size AS retention
FROM a JOIN s USING (cohort)
