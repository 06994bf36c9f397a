-- Monthly sales, premium achievement, policies and sales per active agent
-- of each channel, from the whole-channel monthly rows of the achievement fact.
WITH sales AS (
  SELECT DISTINCT ON (sale_id) * FROM policy_sales
), grains AS (
  SELECT unnest(['DAILY', 'WEEKLY', 'MONTHLY', 'QUARTERLY', 'YEARLY']) AS g
), scopes AS (
  SELECT unnest([TRUE, FALSE]) AS by_product
), fanned AS (
  SELECT g AS aggregation_level,
         CASE g WHEN 'DAILY' THEN sale_date WHEN 'WEEKLY' THEN date_trunc('week', sale_date)::DATE
                WHEN 'MONTHLY' THEN date_trunc('month', sale_date)::DATE
                WHEN 'QUARTERLY' THEN date_trunc('quarter', sale_date)::DATE
                ELSE date_trunc('year', sale_date)::DATE END AS period_start,
         channel_id, CASE WHEN by_product THEN product_id END AS product_id,
         sales_amount, premium_amount, commission_amount, policies, is_new_customer, is_renewal
  FROM sales JOIN grains ON TRUE JOIN scopes ON TRUE
), actual AS (
  SELECT aggregation_level, period_start, channel_id, product_id,
         sum(sales_amount) AS s, sum(premium_amount) AS p, sum(commission_amount) AS c, sum(policies) AS n,
         count(*) FILTER (WHERE is_new_customer) AS new_c, count(*) FILTER (WHERE is_renewal) AS renew
  FROM fanned GROUP BY ALL
), periods AS (
  SELECT *, upper(aggregation_level) AS lvl,
         row_number() OVER (PARTITION BY upper(aggregation_level), period_start, channel_id, product_id
                            ORDER BY reported_at DESC) AS rn
  FROM channel_periods
), joined AS (
  SELECT a.*, t.sales_target, t.premium_target, t.policy_count_target, t.bonus_earned,
         t.number_of_active_agents, t.prospects, t.website_visits, t.conversion_rate, t.digital_conversion_rate,
         t.customer_acquisition_cost, t.customer_satisfaction_score, t.market_sales_amount,
         (a.s * 100)::HUGEINT AS s_c, (a.p * 100)::HUGEINT AS p_c,
         (t.sales_target * 100)::HUGEINT AS st_c, (t.premium_target * 100)::HUGEINT AS pt_c
  FROM actual a LEFT JOIN periods t
    ON t.rn = 1 AND t.lvl = a.aggregation_level AND t.period_start = a.period_start
   AND t.channel_id = a.channel_id AND t.product_id IS NOT DISTINCT FROM a.product_id
), rated AS (
  SELECT *,
         CASE WHEN sales_target > 0 THEN
           (sign(s_c) * ((abs(s_c) * 20000 + st_c) // (2 * st_c)))::DECIMAL(38,0) / 100 END AS sr,
         CASE WHEN premium_target > 0 THEN
           (sign(p_c) * ((abs(p_c) * 20000 + pt_c) // (2 * pt_c)))::DECIMAL(38,0) / 100 END AS pr,
         CASE WHEN policy_count_target > 0 THEN
           (sign(n) * ((abs(n)::HUGEINT * 20000 + policy_count_target) // (2 * policy_count_target)))::DECIMAL(38,0) / 100
         END AS nr
  FROM joined
), fact AS (
SELECT aggregation_level, period_start, channel_id, product_id,
       s::DECIMAL(15,2) AS total_sales_amount, p::DECIMAL(15,2) AS total_premium_amount,
       c::DECIMAL(12,2) AS commission_earned, n::INT AS number_of_policies_sold,
       new_c::INT AS number_of_new_customers, renew::INT AS number_of_renewals,
       CASE WHEN n > 0 THEN (sign(p_c) * ((abs(p_c) * 2 + n) // (2 * n)))::DECIMAL(38,0) / 100 ELSE 0 END::DECIMAL(12,2)
         AS average_policy_value,
       sales_target, premium_target, policy_count_target,
       sr::DECIMAL(6,2) AS sales_achievement_rate, pr::DECIMAL(6,2) AS premium_achievement_rate,
       nr::DECIMAL(6,2) AS policy_achievement_rate,
       (sales_target > 0 AND s >= sales_target) OR (premium_target > 0 AND p >= premium_target)
         OR (policy_count_target > 0 AND n >= policy_count_target) AS is_target_achieved,
       CASE WHEN sr >= 120 THEN 'Excellent' WHEN sr >= 100 THEN 'Good' WHEN sr >= 80 THEN 'Fair'
            WHEN sr IS NOT NULL THEN 'Below Target' END AS performance_tier,
       bonus_earned::DECIMAL(12,2) AS bonus_earned, number_of_active_agents::INT AS number_of_active_agents,
       prospects::INT AS prospects, website_visits::INT AS website_visits,
       conversion_rate::DECIMAL(5,2) AS conversion_rate, digital_conversion_rate::DECIMAL(5,2) AS digital_conversion_rate,
       customer_acquisition_cost::DECIMAL(10,2) AS customer_acquisition_cost,
       customer_satisfaction_score::DECIMAL(4,2) AS customer_satisfaction_score,
       market_sales_amount::DECIMAL(18,2) AS market_sales_amount
FROM rated
WHERE coalesce(abs(sr) < 10000, TRUE) AND coalesce(abs(pr) < 10000, TRUE) AND coalesce(abs(nr) < 10000, TRUE)
  AND coalesce(abs(s) < 1e13, TRUE) AND coalesce(abs(p) < 1e13, TRUE) AND coalesce(abs(c) < 1e10, TRUE)
  AND coalesce(abs(n) < 2147483648, TRUE)
)
SELECT channel_id, period_start AS month_start, total_sales_amount AS total_sales,
       total_premium_amount AS total_premium, number_of_policies_sold AS policies,
       premium_achievement_rate,
       CASE WHEN number_of_active_agents > 0 THEN total_sales_amount::DOUBLE / number_of_active_agents
            ELSE 0.0 END AS productivity_per_agent
FROM fact WHERE aggregation_level = 'MONTHLY' AND product_id IS NULL
