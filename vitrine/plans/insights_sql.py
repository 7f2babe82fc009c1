"""Reference SQL (DuckDB) for ``vitrine.plans.insights``."""

from __future__ import annotations

from vitrine.plans.gold_sql import MART_DELIVERY
from vitrine.plans.sql_fragments import FACT_REVIEWS, ORDER_MEASURES, with_ctes

SELLER_COHORTS_SQL = with_ctes(ORDER_MEASURES) + """,
sold AS (
  SELECT DISTINCT i.seller_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
  FROM order_items i JOIN order_measures o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_status IN ('delivered', 'shipped')
),
firsts AS (SELECT seller_id, min(m) AS m FROM sold GROUP BY 1),
later AS (
  SELECT f.m, f.seller_id, n, EXISTS (FROM sold s WHERE s.seller_id = f.seller_id AND s.m = f.m + to_months(n)) AS still
  FROM firsts f, (VALUES (3), (6)) AS months(n)
)
SELECT strftime(m, '%Y-%m') AS cohort_month, count(DISTINCT seller_id) AS sellers,
       CASE WHEN m + to_months(3) <= (SELECT max(m) FROM sold) THEN avg(CAST(still AS INT)) FILTER (WHERE n = 3) END AS share_after_3_months,
       CASE WHEN m + to_months(6) <= (SELECT max(m) FROM sold) THEN avg(CAST(still AS INT)) FILTER (WHERE n = 6) END AS share_after_6_months
FROM later GROUP BY m"""

SELLER_DISPATCH_DELAYS_SQL = with_ctes(MART_DELIVERY) + """,
sent AS (
  SELECT i.seller_id, i.order_id, bool_or(o.order_delivered_carrier_date > i.shipping_limit_date) AS late_dispatch,
         i.order_id IN (SELECT order_id FROM mart_delivery WHERE NOT is_on_time) AS late_delivery
  FROM order_items i JOIN order_measures o ON o.order_id = i.order_id
  WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL
    AND o.order_delivered_carrier_date IS NOT NULL AND o.order_status IN ('delivered', 'shipped')
  GROUP BY 1, 2
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (WHERE late_dispatch) AS late_dispatches,
       avg(CAST(late_dispatch AS INT)) AS late_dispatch_rate,
       count(*) FILTER (WHERE late_delivery) AS late_deliveries,
       count(*) FILTER (WHERE late_delivery AND late_dispatch) AS late_after_late_dispatch,
       count(*) FILTER (WHERE late_delivery AND NOT late_dispatch) AS late_after_timely_dispatch
FROM sent GROUP BY 1"""

PAYMENT_RECONCILIATION_SQL = with_ctes(ORDER_MEASURES) + """,
amounts AS (
  SELECT order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS charged, 0 AS paid, 1 AS item, 0 AS payment FROM order_items
  UNION ALL SELECT order_id, 0, coalesce(payment_value, 0), 0, 1 FROM order_payments
),
sums AS (
  SELECT order_id, sum(charged) AS charged, sum(paid) AS paid, max(item) AS item, max(payment) AS payment
  FROM amounts WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT s.order_id,
       CASE WHEN payment = 0 THEN 'items_without_payment' WHEN item = 0 THEN 'payment_without_items'
            WHEN paid < charged THEN 'underpaid' ELSE 'overpaid' END AS issue,
       o.order_status, charged, paid, paid - charged AS difference
FROM sums s LEFT JOIN order_measures o ON o.order_id = s.order_id
WHERE payment = 0 OR item = 0 OR paid <> charged"""

CUSTOMER_RFM_SQL = with_ctes(ORDER_MEASURES) + """,
revenue AS (SELECT order_id, sum(price) AS revenue FROM order_items GROUP BY 1),
people AS (
  SELECT c.customer_unique_id, max(CAST(o.order_purchase_timestamp AS DATE)) AS last_purchase,
         count(*) AS orders, coalesce(sum(r.revenue), 0) AS revenue
  FROM order_measures o JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN revenue r ON r.order_id = o.order_id
  WHERE o.order_status IN ('delivered', 'shipped', 'invoiced', 'approved')
    AND o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
  GROUP BY 1
)
SELECT customer_unique_id, last_purchase, max(last_purchase) OVER () - last_purchase AS recency_days, orders, revenue,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary_score
FROM people"""

COMMENT_WORDS_BY_SENTIMENT_SQL = with_ctes(FACT_REVIEWS) + r""",
comments AS (SELECT * FROM fact_reviews WHERE has_comment),
words AS (
  SELECT review_sentiment AS s, unnest(list_distinct(list_transform(
         regexp_extract_all(review_comment_message, '\p{L}[\p{L}\p{M}]*'), lambda x: lower(x)))) AS word
  FROM comments
)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE s = 'positive') AS positive_reviews,
       count(*) FILTER (WHERE s = 'neutral') AS neutral_reviews, count(*) FILTER (WHERE s = 'negative') AS negative_reviews,
       coalesce(count(*) FILTER (WHERE s = 'positive') / nullif((SELECT count(*) FROM comments WHERE review_sentiment = 'positive'), 0), 0.0) AS positive_share,
       coalesce(count(*) FILTER (WHERE s = 'negative') / nullif((SELECT count(*) FROM comments WHERE review_sentiment = 'negative'), 0), 0.0) AS negative_share
FROM words GROUP BY 1"""
