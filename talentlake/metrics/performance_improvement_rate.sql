-- Below-target reviews followed by a better next rated review.
WITH reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), rated AS (
  SELECT *, lead(overall_rating) OVER (PARTITION BY employee_id ORDER BY review_date, review_id) AS next_rating
  FROM reviews
  WHERE rn = 1 AND overall_rating BETWEEN 1 AND 5 AND NOT coalesce(period_start > period_end, FALSE)
)
SELECT date_trunc('quarter', review_date)::DATE AS quarter_start, count(*)::BIGINT AS below_target,
       count(*) FILTER (WHERE next_rating > overall_rating)::BIGINT AS improved,
       count(*) FILTER (WHERE next_rating > overall_rating) * 100.0 / count(*) AS improvement_percent
FROM rated WHERE overall_rating < 3 AND next_rating IS NOT NULL
GROUP BY 1
