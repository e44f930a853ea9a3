-- Local days of the window without a snapshot.
WITH days AS (SELECT CAST(generate_series AS DATE) AS d FROM generate_series(DATE '$start', DATE '$as_of' - INTERVAL 1 DAY, INTERVAL 1 DAY)),
present AS (SELECT DISTINCT CAST(timezone('$tz', date AT TIME ZONE 'UTC') AS DATE) AS d FROM fact_history_subscription)
SELECT strftime(d, '%Y-%m-%d') AS journee, dayname(d) AS weekday FROM days WHERE d NOT IN (SELECT d FROM present)
