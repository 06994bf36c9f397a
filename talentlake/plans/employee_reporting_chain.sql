-- Management chains of current employees by a recursive walk up the
-- latest manager links, stopping at a null manager, a manager without
-- events, or a repeat (which flags the employee's chain as a cycle).
WITH RECURSIVE events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY effective_date DESC, recorded_at DESC, event_id DESC) AS rn
  FROM events
), edges AS (
  SELECT employee_id, manager_id, event_type FROM latest WHERE rn = 1
), walk(employee_id, cur, depth, path, cyc) AS (
  SELECT employee_id, employee_id, 0, [employee_id], FALSE FROM edges WHERE event_type <> 'exit'
  UNION ALL
  SELECT w.employee_id, e.manager_id, w.depth + 1, list_append(w.path, e.manager_id),
         list_contains(w.path, e.manager_id)
  FROM walk w JOIN edges e ON e.employee_id = w.cur
  WHERE NOT w.cyc AND e.manager_id IS NOT NULL AND e.manager_id IN (SELECT employee_id FROM edges)
), cycles AS (
  SELECT DISTINCT employee_id FROM walk WHERE cyc
)
SELECT w.employee_id, w.cur AS manager_id, w.depth::INT AS depth, c.employee_id IS NOT NULL AS in_cycle
FROM walk w LEFT JOIN cycles c USING (employee_id)
WHERE w.depth >= 1 AND NOT w.cyc
