-- Monthly exits by type over the month-end active headcount.
WITH events AS (
  SELECT DISTINCT ON (event_id) * FROM job_events
), people AS (
  SELECT employee_id,
         min(effective_date) FILTER (WHERE event_type = 'hire') AS hire_date,
         max(effective_date) FILTER (WHERE event_type = 'exit') AS exit_date
  FROM events GROUP BY employee_id
), months AS (
  SELECT (DATE '2021-01-01' + to_months(range::INT))::DATE AS month_start FROM range(0, 60)
), heads AS (
  SELECT m.month_start, count(p.employee_id) AS hc
  FROM months m LEFT JOIN people p
    ON p.hire_date <= last_day(m.month_start)
   AND (p.exit_date IS NULL OR date_trunc('month', p.exit_date) > m.month_start)
  GROUP BY m.month_start
), terms AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY effective_date DESC, extracted_at DESC, record_id DESC) AS rn
  FROM hris_employees WHERE employee_id IS NOT NULL AND termination_date IS NOT NULL
), exits AS (
  SELECT date_trunc('month', e.effective_date)::DATE AS month_start, count(*) AS n,
         count(*) FILTER (WHERE t.termination_type = 'Voluntary') AS vol,
         count(*) FILTER (WHERE t.termination_type = 'Involuntary') AS invol
  FROM events e LEFT JOIN terms t ON t.employee_id = e.employee_id AND t.rn = 1
  WHERE e.event_type = 'exit' GROUP BY 1
)
SELECT h.month_start, coalesce(x.n, 0)::BIGINT AS exits, coalesce(x.vol, 0)::BIGINT AS voluntary_exits,
       coalesce(x.invol, 0)::BIGINT AS involuntary_exits, h.hc::DOUBLE AS mean_headcount,
       CASE WHEN h.hc <> 0 THEN coalesce(x.n, 0) * 100.0 / h.hc END AS turnover_rate,
       CASE WHEN h.hc <> 0 THEN coalesce(x.vol, 0) * 100.0 / h.hc END AS voluntary_rate,
       CASE WHEN h.hc <> 0 THEN coalesce(x.invol, 0) * 100.0 / h.hc END AS involuntary_rate
FROM heads h LEFT JOIN exits x USING (month_start)
