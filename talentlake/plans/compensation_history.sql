-- Previous and new pay for every promotion and pay change; the percent is
-- rounded half up in integer arithmetic on cents.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), ordered AS (
  SELECT *, lag(base_salary) OVER w AS prev_base, lag(total_compensation) OVER w AS prev_total
  FROM events
  WINDOW w AS (PARTITION BY employee_id ORDER BY effective_date, recorded_at, event_id)
), pay AS (
  SELECT *, (base_salary * 100)::HUGEINT AS new_c, (prev_base * 100)::HUGEINT AS old_c
  FROM ordered WHERE event_type IN ('promotion', 'pay_change')
)
SELECT event_id, employee_id, effective_date, pay_grade, reason AS change_reason,
       prev_base AS previous_base_salary, base_salary AS new_base_salary,
       (base_salary - prev_base)::DECIMAL(12,2) AS salary_change_amount,
       CASE WHEN prev_base > 0 THEN
         (sign(new_c - old_c) * ((abs(new_c - old_c) * 20000 + old_c) // (2 * old_c)))::DECIMAL(18,0) / 100
       END::DECIMAL(6,2) AS salary_change_percent,
       prev_total AS previous_total_comp, total_compensation AS new_total_comp,
       bonus_amount, stock_options_granted
FROM pay
