-- History readings delivered more than once.
WITH rows AS (SELECT *, count(*) OVER (PARTITION BY region_code, ts, nature) AS copies FROM power_history)
SELECT region_code, ts, nature, max(copies) AS copies, count(DISTINCT rows::VARCHAR) AS versions,
    count(DISTINCT rows::VARCHAR) > 1 AS conflicting
FROM rows WHERE copies > 1 GROUP BY 1, 2, 3
