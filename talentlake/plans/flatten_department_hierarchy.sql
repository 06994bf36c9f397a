-- Ancestor table of the current department tree by a recursive walk up
-- parent links among current departments, stopping before a repeat.
WITH RECURSIVE records AS (
  SELECT *, row_number() OVER (PARTITION BY department_id, effective_date ORDER BY recorded_at DESC) AS rn
  FROM org_units
), current AS (
  SELECT department_id, parent_department_id,
         row_number() OVER (PARTITION BY department_id ORDER BY effective_date DESC) AS pick
  FROM records WHERE rn = 1
), edges AS (
  SELECT department_id, parent_department_id FROM current WHERE pick = 1
), walk(department_id, ancestor_id, depth, path, cyc) AS (
  SELECT department_id, department_id, 0, [department_id], FALSE FROM edges
  UNION ALL
  SELECT w.department_id, e.parent_department_id, w.depth + 1, list_prepend(e.parent_department_id, w.path),
         list_contains(w.path, e.parent_department_id)
  FROM walk w JOIN edges e ON e.department_id = w.ancestor_id
  WHERE NOT w.cyc AND e.parent_department_id IN (SELECT department_id FROM edges)
), cycles AS (
  SELECT DISTINCT department_id FROM walk WHERE cyc
)
SELECT w.department_id, w.ancestor_id, w.depth::INT AS depth, w.path, c.department_id IS NOT NULL AS in_cycle
FROM walk w LEFT JOIN cycles c USING (department_id)
WHERE NOT w.cyc
