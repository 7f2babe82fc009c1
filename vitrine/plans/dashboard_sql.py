"""Reference SQL (DuckDB) for the dashboard queries with an exact answer.
The approximate ones (sketch-based distinct counts and quantiles) have no
entry here; their tests check the error bounds against exact values."""

from __future__ import annotations

from vitrine.plans.gold_sql import (
    MART_DELIVERY,
    MART_SATISFACTION,
    MART_SELLER_PERFORMANCE,
    SALES_LINES,
)
from vitrine.plans.sql_fragments import (
    CUSTOMER_KEYS,
    DIM_CUSTOMERS,
    DIM_SELLERS,
    ORDER_MEASURES,
    FACT_REVIEWS,
    delay_bucket,
    with_ctes,
)

_LOGISTICS = """
       count(*) AS delivered_orders,
       avg(delivery_time_days) AS avg_lead_time_days,
       avg(delay_days) AS avg_delay_days,
       avg(CAST(is_on_time AS INTEGER)) AS on_time_rate,
       count(*) FILTER (WHERE is_on_time = false) AS late_orders"""

LOGISTICS_KPIS_SQL = with_ctes(MART_DELIVERY) + f"\nSELECT {_LOGISTICS}\nFROM mart_delivery"

LOGISTICS_BY_STATE_SQL = (
    with_ctes(MART_DELIVERY)
    + f"\nSELECT customer_state, {_LOGISTICS}\nFROM mart_delivery GROUP BY customer_state"
)

DELAY_DISTRIBUTION_SQL = with_ctes(MART_DELIVERY) + f""",
buckets(delay_bucket) AS (
  VALUES ('7+ dias adiantado'), ('no prazo'), ('até 3 dias de atraso'),
         ('4 a 7 dias de atraso'), ('mais de 7 dias de atraso')
),
counted AS (
  SELECT {delay_bucket('delay_days')} AS delay_bucket, count(*) AS orders
  FROM mart_delivery GROUP BY 1
)
SELECT b.delay_bucket, coalesce(c.orders, 0) AS orders,
       CASE WHEN (SELECT count(*) FROM mart_delivery) = 0 THEN 0.0
            ELSE coalesce(c.orders, 0) * 1.0 / (SELECT count(*) FROM mart_delivery) END AS share
FROM buckets b LEFT JOIN counted c ON c.delay_bucket = b.delay_bucket"""

WORST_ROUTES_SQL = with_ctes(MART_DELIVERY) + """,
routes AS (
  SELECT delivery_route, count(*) AS orders,
         avg(CAST(is_on_time AS INTEGER)) AS on_time_rate, avg(delay_days) AS avg_delay_days
  FROM mart_delivery
  WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
  GROUP BY delivery_route
  HAVING count(*) >= 30 AND avg(CAST(is_on_time AS INTEGER)) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY on_time_rate, delivery_route) AS INTEGER) AS rank,
       delivery_route, orders, on_time_rate, avg_delay_days
FROM routes
ORDER BY on_time_rate, delivery_route
LIMIT 10"""

_NPS = """
       count(*) AS reviews,
       count(*) FILTER (WHERE review_score = 5) AS promoters,
       count(*) FILTER (WHERE review_score = 4) AS passives,
       count(*) FILTER (WHERE review_score IS NULL OR review_score NOT IN (4, 5)) AS detractors,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         100.0 * (count(*) FILTER (WHERE review_score = 5)
                  - count(*) FILTER (WHERE review_score IS NULL OR review_score NOT IN (4, 5)))
         / count(*) END AS nps"""

NPS_SUMMARY_SQL = with_ctes(MART_SATISFACTION) + f"\nSELECT {_NPS}\nFROM mart_satisfaction"

NPS_BY_MONTH_SQL = (
    with_ctes(MART_SATISFACTION)
    + f"\nSELECT order_year_month, {_NPS}\nFROM mart_satisfaction GROUP BY order_year_month"
)

_NPS_ONLY = """
       100.0 * (count(*) FILTER (WHERE review_score = 5)
                - count(*) FILTER (WHERE review_score IS NULL OR review_score NOT IN (4, 5)))
         / count(*) AS nps"""

SCORE_BY_CATEGORY_SQL = with_ctes(MART_SATISFACTION) + f"""
SELECT main_category, count(*) AS reviews, count(review_score) AS scored_reviews,
       avg(review_score) AS avg_review_score, {_NPS_ONLY}
FROM mart_satisfaction GROUP BY main_category"""

SCORE_BY_SELLER_SQL = with_ctes(MART_SATISFACTION) + """
SELECT main_seller_id, count(*) AS reviews, avg(review_score) AS avg_review_score,
       avg(CASE WHEN nps_category = 'detractor' THEN 1 ELSE 0 END) AS detractor_share
FROM mart_satisfaction GROUP BY main_seller_id"""

SCORE_BY_SENTIMENT_SQL = with_ctes(FACT_REVIEWS) + """
SELECT review_sentiment, count(*) AS reviews, avg(review_score) AS avg_review_score,
       avg(CAST(has_comment AS INTEGER)) AS comment_share,
       avg(response_time_hours) AS avg_response_hours
FROM fact_reviews GROUP BY review_sentiment"""

SCORE_BY_DELAY_BUCKET_SQL = with_ctes(MART_SATISFACTION) + f"""
SELECT {delay_bucket('delay_days')} AS delay_bucket, count(*) AS reviews,
       avg(review_score) AS avg_review_score, {_NPS_ONLY}
FROM mart_satisfaction GROUP BY 1"""

DELAY_SCORE_CORRELATION_SQL = with_ctes(MART_SATISFACTION) + """,
pairs AS (
  SELECT delay_days AS x, CAST(review_score AS DOUBLE) AS y FROM mart_satisfaction
  WHERE delay_days IS NOT NULL AND review_score IS NOT NULL
)
SELECT count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_samp(x) > 0 AND var_samp(y) > 0 THEN corr(x, y) END
         AS correlation
FROM pairs"""

_SALES = """
       sum(gmv) AS total_gmv, sum(price) AS total_revenue,
       count(DISTINCT order_id) AS total_orders"""

EXECUTIVE_KPIS_SQL = with_ctes(SALES_LINES) + f"""
SELECT {_SALES}, count(DISTINCT customer_unique_id) AS total_customers,
       CASE WHEN count(DISTINCT order_id) > 0
            THEN CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) END AS avg_ticket
FROM sales_lines"""

GMV_TREND_SQL = with_ctes(SALES_LINES) + f"""
SELECT order_year_month, {_SALES},
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM sales_lines GROUP BY order_year_month"""

SALES_BY_STATE_SQL = with_ctes(SALES_LINES) + f"""
SELECT customer_state, {_SALES}, count(DISTINCT customer_unique_id) AS total_customers,
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM sales_lines GROUP BY customer_state"""

SALES_BY_CATEGORY_SQL = with_ctes(SALES_LINES) + f"""
SELECT product_category_name_english, {_SALES}, count(order_item_id) AS total_items,
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM sales_lines GROUP BY product_category_name_english"""


def _top_by_gmv(key: str) -> str:
    return with_ctes(SALES_LINES) + f""",
per_key AS (
  SELECT {key}, sum(gmv) AS total_gmv, count(DISTINCT order_id) AS total_orders
  FROM sales_lines WHERE {key} IS NOT NULL GROUP BY {key}
)
SELECT CAST(row_number() OVER (ORDER BY total_gmv DESC NULLS LAST, {key}) AS INTEGER) AS rank,
       {key}, total_gmv, total_orders
FROM per_key ORDER BY total_gmv DESC NULLS LAST, {key} LIMIT 10"""


TOP_CATEGORIES_BY_GMV_SQL = _top_by_gmv("product_category_name_english")
TOP_STATES_BY_GMV_SQL = _top_by_gmv("customer_state")

TIER_SUMMARY_SQL = with_ctes(MART_SELLER_PERFORMANCE) + """
SELECT seller_tier, count(*) AS seller_months, count(DISTINCT seller_id) AS sellers,
       avg(on_time_rate) AS avg_on_time_rate, avg(avg_review_score) AS avg_review_score,
       sum(total_revenue) AS total_revenue
FROM mart_seller_performance GROUP BY seller_tier"""

SELLER_RANKING_SQL = with_ctes(MART_SELLER_PERFORMANCE) + """,
ranked AS (
  SELECT *, CAST(row_number() OVER (
    PARTITION BY order_year_month
    ORDER BY total_revenue DESC NULLS LAST, seller_id, seller_state, seller_city) AS INTEGER) AS rank
  FROM mart_seller_performance
)
SELECT order_year_month, rank, seller_id, total_revenue, total_orders, on_time_rate,
       avg_review_score, seller_tier
FROM ranked WHERE rank <= 10"""

REPEAT_CUSTOMERS_BY_STATE_SQL = with_ctes(DIM_CUSTOMERS) + """
SELECT customer_state, count(*) AS people,
       count(*) FILTER (WHERE is_repeat_customer) AS repeat_people,
       count(*) FILTER (WHERE is_repeat_customer) * 1.0 / count(*) AS repeat_share
FROM dim_customers GROUP BY customer_state"""

DIM_CALENDAR = """
calendar AS (
  SELECT CAST(d AS DATE) AS date_day
  FROM (SELECT min(CAST(order_purchase_timestamp AS DATE)) AS lo,
               max(CAST(order_purchase_timestamp AS DATE)) AS hi FROM order_headers) s,
       generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)
)"""

DIM_CALENDAR_SQL = with_ctes(DIM_CALENDAR) + """
SELECT date_day, CAST(year(date_day) AS INTEGER) AS year,
       CAST(quarter(date_day) AS INTEGER) AS quarter,
       CAST(month(date_day) AS INTEGER) AS month,
       strftime(date_day, '%Y-%m') AS year_month,
       CAST(isodow(date_day) AS INTEGER) AS weekday,
       isodow(date_day) >= 6 AS is_weekend
FROM calendar"""

OPEN_ORDERS_BY_DAY_SQL = with_ctes(DIM_CALENDAR) + """,
live AS (
  SELECT * FROM order_headers
  WHERE coalesce(lower(trim(order_status)), '') NOT IN ('canceled', 'unavailable')
    AND (coalesce(lower(trim(order_status)), '') <> 'delivered' OR order_delivered_customer_date IS NOT NULL)
),
waiting AS (
  SELECT date_day, order_id, order_estimated_delivery_date < date_day + INTERVAL 1 DAY AS overdue,
         CASE WHEN order_delivered_carrier_date < date_day + INTERVAL 1 DAY THEN 'delivery'
              WHEN order_approved_at < date_day + INTERVAL 1 DAY THEN 'handover'
              ELSE 'approval' END AS stage
  FROM calendar JOIN live ON order_purchase_timestamp < date_day + INTERVAL 1 DAY
    AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= date_day + INTERVAL 1 DAY)
)
SELECT date_day, count(order_id) AS open_orders,
       count(order_id) FILTER (stage = 'approval') AS waiting_approval,
       count(order_id) FILTER (stage = 'handover') AS waiting_handover,
       count(order_id) FILTER (stage = 'delivery') AS waiting_delivery,
       count(order_id) FILTER (overdue) AS overdue_orders
FROM calendar LEFT JOIN waiting USING (date_day) GROUP BY date_day"""

DAILY_SALES_CALENDAR_SQL = with_ctes(DIM_CALENDAR) + """,
qualifying AS (
  SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS date_day FROM order_headers
  WHERE lower(trim(order_status)) IN ('delivered', 'shipped', 'invoiced', 'approved')
),
per_day AS (
  SELECT q.date_day, count(DISTINCT q.order_id) AS orders,
         sum(i.price + i.freight_value) AS gmv, count(i.order_item_id) AS items
  FROM qualifying q LEFT JOIN order_items i ON i.order_id = q.order_id
  GROUP BY q.date_day
)
SELECT c.date_day, strftime(c.date_day, '%Y-%m') AS year_month,
       CAST(isodow(c.date_day) AS INTEGER) AS weekday,
       coalesce(p.orders, 0) AS orders, coalesce(p.gmv, 0) AS gmv, coalesce(p.items, 0) AS items
FROM calendar c LEFT JOIN per_day p ON p.date_day = c.date_day"""

SALES_BY_WEEKDAY_SQL = with_ctes(SALES_LINES) + """
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
       isodow(order_purchase_timestamp) >= 6 AS is_weekend,
       sum(gmv) AS total_gmv, sum(price) AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       CAST(sum(price) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
FROM sales_lines GROUP BY 1, 2"""

PAYMENT_MIX_BY_MONTH_SQL = """
SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS order_year_month, p.payment_type,
       count(DISTINCT p.order_id) AS orders, count(*) AS payments,
       sum(p.payment_value) AS paid_value,
       avg(p.payment_installments) AS avg_installments
FROM order_payments p LEFT JOIN order_headers o ON o.order_id = p.order_id
GROUP BY 1, 2"""

REVIEW_ANSWER_SLA_SQL = with_ctes(FACT_REVIEWS) + """
SELECT strftime(review_creation_date, '%Y-%m') AS review_month, count(*) AS reviews,
       count(response_time_hours) AS answered,
       CASE WHEN count(response_time_hours) > 0 THEN count(*) FILTER (WHERE response_time_hours <= 24)
            * 1.0 / count(response_time_hours) END AS within_24h,
       CASE WHEN count(response_time_hours) > 0 THEN count(*) FILTER (WHERE response_time_hours <= 48)
            * 1.0 / count(response_time_hours) END AS within_48h,
       CASE WHEN count(response_time_hours) > 0 THEN count(*) FILTER (WHERE response_time_hours <= 72)
            * 1.0 / count(response_time_hours) END AS within_72h,
       avg(response_time_hours) AS avg_response_hours
FROM fact_reviews GROUP BY 1"""

FREIGHT_SHARE_BY_ROUTE_SQL = with_ctes(ORDER_MEASURES, CUSTOMER_KEYS, DIM_SELLERS) + """
SELECT concat_ws(' → ', s.seller_state, k.customer_state) AS delivery_route,
       count(*) AS items, count(DISTINCT i.order_id) AS orders,
       sum(i.price) AS revenue, sum(i.freight_value) AS freight,
       CASE WHEN sum(i.price) + sum(i.freight_value) > 0
            THEN CAST(sum(i.freight_value) AS DOUBLE) / CAST(sum(i.price) + sum(i.freight_value) AS DOUBLE)
            ELSE 0.0 END AS freight_share
FROM order_items i
JOIN order_measures o ON o.order_id = i.order_id
LEFT JOIN customer_keys k ON k.customer_id = o.customer_id
LEFT JOIN dim_sellers s ON s.seller_id = i.seller_id
WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
GROUP BY 1"""

CUSTOMER_COHORTS_SQL = with_ctes(ORDER_MEASURES, CUSTOMER_KEYS) + """,
bought AS (
  SELECT k.customer_unique_id AS person, o.order_purchase_timestamp AS ts
  FROM order_measures o JOIN customer_keys k ON k.customer_id = o.customer_id
  WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
    AND o.order_purchase_timestamp IS NOT NULL AND k.customer_unique_id IS NOT NULL
),
firsts AS (SELECT person, min(ts) AS first_ts FROM bought GROUP BY person),
nexts AS (
  SELECT f.person, f.first_ts, min(b.ts) FILTER (WHERE b.ts > f.first_ts) AS next_ts
  FROM firsts f JOIN bought b ON b.person = f.person GROUP BY f.person, f.first_ts
)
SELECT strftime(first_ts, '%Y-%m') AS cohort_month, count(*) AS people,
       count(*) FILTER (WHERE date_diff('second', first_ts, next_ts) <= 30 * 86400) * 1.0 / count(*) AS repeat_30d,
       count(*) FILTER (WHERE date_diff('second', first_ts, next_ts) <= 90 * 86400) * 1.0 / count(*) AS repeat_90d,
       count(*) FILTER (WHERE date_diff('second', first_ts, next_ts) <= 180 * 86400) * 1.0 / count(*) AS repeat_180d
FROM nexts GROUP BY 1"""


def _monthly(mart: str, name: str, figures: str) -> str:
    return f"({with_ctes(mart)} SELECT order_year_month AS m, {figures} FROM {name} GROUP BY 1)"


MONTHLY_SCORECARD_SQL = f"""
WITH sales AS {_monthly(SALES_LINES, "sales_lines", "count(DISTINCT order_id) AS total_orders, sum(gmv) AS total_gmv")},
delivery AS {_monthly(MART_DELIVERY, "mart_delivery", '''count(*) AS deliveries, avg(CAST(is_on_time AS INT)) AS on_time_rate,
  avg(delay_days) AS avg_delay_days''')},
satisfaction AS {_monthly(MART_SATISFACTION, "mart_satisfaction", "count(*) AS reviews, avg(nps_score_contribution) AS nps")},
sellers AS {_monthly(MART_SELLER_PERFORMANCE, "mart_seller_performance", "count(DISTINCT seller_id) AS active_sellers")},
span AS (SELECT date_trunc('month', min(order_purchase_timestamp)) AS lo, max(order_purchase_timestamp) AS hi FROM order_headers),
months AS (
  SELECT CAST(d AS DATE) AS date_reference, strftime(d, '%Y-%m') AS m FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS d FROM span)
  UNION ALL
  SELECT NULL, NULL WHERE EXISTS (FROM sales WHERE m IS NULL) OR EXISTS (FROM delivery WHERE m IS NULL)
    OR EXISTS (FROM satisfaction WHERE m IS NULL) OR EXISTS (FROM sellers WHERE m IS NULL)
)
SELECT date_reference, months.m AS year_month, coalesce(total_orders, 0) AS total_orders, coalesce(total_gmv, 0) AS total_gmv,
       coalesce(deliveries, 0) AS deliveries, on_time_rate, avg_delay_days, coalesce(reviews, 0) AS reviews, nps,
       coalesce(active_sellers, 0) AS active_sellers
FROM months
LEFT JOIN sales ON sales.m IS NOT DISTINCT FROM months.m
LEFT JOIN delivery ON delivery.m IS NOT DISTINCT FROM months.m
LEFT JOIN satisfaction ON satisfaction.m IS NOT DISTINCT FROM months.m
LEFT JOIN sellers ON sellers.m IS NOT DISTINCT FROM months.m"""

CATEGORY_SALES_TREND_SQL = with_ctes(SALES_LINES) + """,
sales AS (
  SELECT product_category_name_english AS category, CAST(order_purchase_timestamp AS DATE) AS d, sum(gmv) AS gmv
  FROM sales_lines WHERE order_item_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
),
spans AS (SELECT category, min(d) AS lo, (SELECT max(d) FROM sales) AS hi FROM sales GROUP BY 1),
days AS (SELECT category, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM spans),
filled AS (
  SELECT days.category, days.d, coalesce(gmv, 0) AS gmv
  FROM days LEFT JOIN sales ON sales.category IS NOT DISTINCT FROM days.category AND sales.d = days.d
),
sums AS (
  SELECT *, sum(gmv) OVER (PARTITION BY category ORDER BY d ROWS 6 PRECEDING) AS week,
         sum(gmv) OVER (PARTITION BY category ORDER BY d ROWS 27 PRECEDING) AS four_weeks,
         sum(gmv) OVER (PARTITION BY category ORDER BY d ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS week_before
  FROM filled
)
SELECT d AS date_day, category AS product_category_name_english, gmv, week AS gmv_7_days, four_weeks AS gmv_28_days,
       CAST(week AS DOUBLE) / nullif(CAST(week_before AS DOUBLE), 0) - 1 AS change_7_days
FROM sums"""

# The angle between two unit vectors, from the length of the line that joins them.
DELIVERY_BY_DISTANCE_SQL = with_ctes(MART_DELIVERY) + """,
points AS (
  SELECT *, cos(radians(seller_lat)) * cos(radians(seller_lng)) - cos(radians(customer_lat)) * cos(radians(customer_lng)) AS x,
         cos(radians(seller_lat)) * sin(radians(seller_lng)) - cos(radians(customer_lat)) * sin(radians(customer_lng)) AS y,
         sin(radians(seller_lat)) - sin(radians(customer_lat)) AS z
  FROM mart_delivery
),
distances AS (SELECT *, 2 * 6371.0 * asin(sqrt(x * x + y * y + z * z) / 2) AS km FROM points)
SELECT CASE WHEN km < 100 THEN 0 WHEN km < 300 THEN 100 WHEN km < 600 THEN 300 WHEN km < 1000 THEN 600
            WHEN km < 2000 THEN 1000 WHEN km >= 2000 THEN 2000 END AS from_km,
       count(*) AS deliveries, avg(km) AS avg_distance_km, avg(delivery_time_days) AS avg_delivery_days,
       avg(delay_days) AS avg_delay_days, avg(CAST(is_on_time AS INT)) AS on_time_rate,
       CAST(sum(total_freight) FILTER (WHERE total_items IS NOT NULL) AS DOUBLE)
         / sum(total_items) FILTER (WHERE total_freight IS NOT NULL) AS freight_per_item
FROM distances GROUP BY 1"""
