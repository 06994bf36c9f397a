-- One cleaned record per employee: keyless rows dropped, email trimmed of
-- blanks and lower-cased, phone reduced to digits, latest record kept.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id
                               ORDER BY effective_date DESC, extracted_at DESC, record_id DESC) AS rn
  FROM hris_employees WHERE employee_id IS NOT NULL
)
SELECT record_id, employee_id, source_system, extracted_at, effective_date, first_name, last_name,
       lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone, national_id,
       date_of_birth, gender, ethnicity, marital_status, hire_date, termination_date, last_working_date,
       termination_type, termination_reason, exit_interview_completed, rehire_eligible, employment_status,
       employment_type, employee_level, job_grade, is_manager, manager_id
FROM ranked WHERE rn = 1
