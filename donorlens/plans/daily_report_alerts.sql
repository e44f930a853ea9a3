-- Figures of the daily breakdown compared with the same weekday of the eight weeks before.
WITH r AS (
  SELECT CAST(journee AS DATE) AS day, information_extraite AS label,
         CASE WHEN information_extraite = 'Contributeur mensuel actif' THEN quantite ELSE dollars END AS value
  FROM ($daily_breakdown)
), v AS (
  SELECT d.day, l.label, r.label IS NOT NULL AS reported, CAST(coalesce(r.value, 0) AS DECIMAL(18,2)) AS value
  FROM (SELECT CAST(generate_series AS DATE) AS day FROM generate_series(DATE '$start', DATE '$as_of' - INTERVAL 1 DAY, INTERVAL 1 DAY)) d
  CROSS JOIN (SELECT DISTINCT label FROM r) l LEFT JOIN r ON r.day = d.day AND r.label = l.label
), u AS (
  SELECT v.day, v.label, v.reported, v.value, list_sort(list(p.value)) AS past
  FROM v JOIN v p ON p.label = v.label AND p.day IN (v.day - 7, v.day - 14, v.day - 21, v.day - 28, v.day - 35, v.day - 42, v.day - 49, v.day - 56)
  WHERE v.day >= DATE '$start' + 56 GROUP BY ALL
), m AS (SELECT *, CAST((past[4] + past[5]) * 0.5 AS DECIMAL(18,3)) AS usual FROM u)
SELECT strftime(day, '%Y-%m-%d') AS journee, label AS information_extraite,
       CASE WHEN value > 3 * usual THEN 'high' WHEN NOT reported THEN 'missing' ELSE 'low' END AS alert, value, usual
FROM m WHERE usual <> 0 AND (value > 3 * usual OR NOT reported OR 3 * value < usual)
