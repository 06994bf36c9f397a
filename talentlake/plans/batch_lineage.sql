-- Rows per extract batch at each step from landing to dimension versions.
WITH landed AS (
  SELECT source_system, extracted_at::DATE AS extract_date, count(*)::BIGINT AS bronze_rows
  FROM hris_employees GROUP BY ALL
), uniq AS (
  SELECT DISTINCT * FROM hris_employees
), keyed AS (
  SELECT * FROM uniq WHERE employee_id IS NOT NULL AND hire_date IS NOT NULL
), chosen AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id, effective_date
                               ORDER BY extracted_at DESC, record_id DESC) AS rn FROM keyed
), d AS (SELECT source_system, extracted_at::DATE AS extract_date, count(*) AS n FROM uniq GROUP BY ALL
), k AS (SELECT source_system, extracted_at::DATE AS extract_date, count(*) AS n FROM keyed GROUP BY ALL
), c AS (SELECT source_system, extracted_at::DATE AS extract_date, count(*) AS n FROM chosen WHERE rn = 1 GROUP BY ALL)
SELECT l.source_system, l.extract_date, l.bronze_rows, coalesce(d.n, 0)::BIGINT AS distinct_rows,
       coalesce(k.n, 0)::BIGINT AS keyed_rows, coalesce(c.n, 0)::BIGINT AS chosen_rows
FROM landed l
LEFT JOIN d USING (source_system, extract_date)
LEFT JOIN k USING (source_system, extract_date)
LEFT JOIN c USING (source_system, extract_date)
