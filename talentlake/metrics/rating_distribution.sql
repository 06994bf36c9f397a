-- Rated reviews per whole-number band and quarter with each band's share.
WITH reviews AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY submitted_at DESC) AS rn FROM perf_reviews
), rated AS (
  SELECT * FROM reviews
  WHERE rn = 1 AND overall_rating BETWEEN 1 AND 5 AND NOT coalesce(period_start > period_end, FALSE)
), counted AS (
  SELECT date_trunc('quarter', review_date)::DATE AS quarter_start, floor(overall_rating)::INT::VARCHAR AS rating_band,
         count(*) AS reviews
  FROM rated GROUP BY 1, 2
)
SELECT quarter_start, rating_band, reviews::BIGINT AS reviews,
       reviews * 100.0 / sum(reviews) OVER (PARTITION BY quarter_start) AS share_percent
FROM counted
