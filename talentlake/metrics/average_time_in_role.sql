-- Mean days in role before each move, per quarter of the move.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), ordered AS (
  SELECT *,
         row_number() OVER w AS seq,
         lag(department_id) OVER w AS p_dept, lag(position_id) OVER w AS p_pos,
         lag(location_id) OVER w AS p_loc, lag(manager_id) OVER w AS p_mgr, lag(base_salary) OVER w AS p_base
  FROM events
  WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, recorded_at, event_id)
), starts AS (
  SELECT *, CASE WHEN seq = 1 OR position_id IS DISTINCT FROM p_pos THEN effective_date END AS pos_start FROM ordered
), roles AS (
  SELECT *, max(pos_start) OVER (PARTITION BY employee_id ORDER BY effective_date, recorded_at, event_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS role_start
  FROM starts
), moves AS (
  SELECT * FROM roles
  WHERE seq > 1 AND event_type <> 'exit'
    AND (department_id IS DISTINCT FROM p_dept OR position_id IS DISTINCT FROM p_pos
         OR location_id IS DISTINCT FROM p_loc OR manager_id IS DISTINCT FROM p_mgr)
), positions AS (
  SELECT DISTINCT position_id, effective_date, job_level FROM job_positions
), new_level AS (
  SELECT m.event_id, p.job_level,
         row_number() OVER (PARTITION BY m.event_id ORDER BY p.effective_date DESC) AS rn
  FROM moves m JOIN positions p ON p.position_id = m.position_id AND p.effective_date <= m.effective_date
), old_level AS (
  SELECT m.event_id, p.job_level,
         row_number() OVER (PARTITION BY m.event_id ORDER BY p.effective_date DESC) AS rn
  FROM moves m JOIN positions p ON p.position_id = m.p_pos AND p.effective_date <= m.effective_date
), reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), valid_reviews AS (
  SELECT * FROM reviews
  WHERE rn = 1 AND NOT coalesce(overall_rating < 1 OR overall_rating > 5, FALSE)
    AND NOT coalesce(period_start > period_end, FALSE)
), potential AS (
  SELECT m.event_id, r.potential_rating,
         row_number() OVER (PARTITION BY m.event_id ORDER BY r.review_date DESC, r.review_id DESC) AS rn
  FROM moves m JOIN valid_reviews r ON r.employee_id = m.employee_id AND r.review_date < m.effective_date
), ranked AS (
  SELECT m.*, o.job_level AS previous_job_level, n.job_level AS new_job_level, pt.potential_rating,
         CASE o.job_level WHEN 'Junior' THEN 1 WHEN 'Senior' THEN 2 WHEN 'Lead' THEN 3 WHEN 'Manager' THEN 4
           WHEN 'Director' THEN 5 WHEN 'VP' THEN 6 WHEN 'C-Level' THEN 7 END AS old_r,
         CASE n.job_level WHEN 'Junior' THEN 1 WHEN 'Senior' THEN 2 WHEN 'Lead' THEN 3 WHEN 'Manager' THEN 4
           WHEN 'Director' THEN 5 WHEN 'VP' THEN 6 WHEN 'C-Level' THEN 7 END AS new_r,
         (base_salary * 100)::HUGEINT AS new_c, (p_base * 100)::HUGEINT AS old_c
  FROM moves m
  LEFT JOIN old_level o ON o.event_id = m.event_id AND o.rn = 1
  LEFT JOIN new_level n ON n.event_id = m.event_id AND n.rn = 1
  LEFT JOIN potential pt ON pt.event_id = m.event_id AND pt.rn = 1
), fact AS (
SELECT event_id, employee_id, effective_date,
       CASE WHEN new_r > old_r THEN 'Promotion' WHEN new_r < old_r THEN 'Demotion'
            WHEN department_id IS DISTINCT FROM p_dept THEN 'Department Transfer'
            WHEN position_id IS DISTINCT FROM p_pos THEN 'Lateral Transfer'
            WHEN location_id IS DISTINCT FROM p_loc THEN 'Location Transfer'
            ELSE 'Manager Change' END AS movement_type,
       reason AS movement_reason, p_dept AS previous_department_id, department_id AS new_department_id,
       p_pos AS previous_position_id, position_id AS new_position_id, p_loc AS previous_location_id,
       location_id AS new_location_id, p_mgr AS previous_manager_id, manager_id AS new_manager_id,
       previous_job_level, new_job_level,
       (CASE WHEN new_r = old_r + 1 THEN 1 WHEN new_r = old_r THEN 0 ELSE -1 END)::INT AS level_change,
       p_base AS previous_salary, base_salary AS new_salary,
       CASE WHEN p_base > 0 THEN
         (sign(new_c - old_c) * ((abs(new_c - old_c) * 20000 + old_c) // (2 * old_c)))::DECIMAL(18,0) / 100
       END::DECIMAL(6,2) AS salary_change_percent,
       (effective_date - role_start)::INT AS time_in_previous_role_days,
       coalesce(potential_rating = 'High', FALSE) AS is_high_potential
FROM ranked
)
SELECT date_trunc('quarter', effective_date)::DATE AS quarter_start, count(*)::BIGINT AS moves,
       avg(time_in_previous_role_days::DOUBLE) AS avg_days_in_role
FROM fact GROUP BY 1
