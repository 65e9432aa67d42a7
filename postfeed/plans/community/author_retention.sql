WITH weeks AS (
    SELECT DISTINCT auteur, date_trunc('week', received_at)::date AS week,
           min(week) OVER (PARTITION BY auteur) AS cohort_week, max(week) OVER () AS last_week
    FROM distinct_posts
    WHERE auteur IS NOT NULL
)
SELECT cohort_week, weeks_later::int AS weeks_later, count(DISTINCT auteur) AS cohort_size,
       count(*) FILTER (week - cohort_week = 7 * weeks_later) AS active,
       active / cohort_size AS retention
FROM (SELECT *, unnest(generate_series((last_week - cohort_week) // 7)) AS weeks_later FROM weeks)
GROUP BY cohort_week, weeks_later
