"""Reference SQL (DuckDB) for the analytical marts and build audits.

Each constant states what the Spark job of the same name returns, over the
raw tables registered as views. Only queries with an exact answer have one;
the approximate sketches are tested against exact counts instead.
"""

from starforge.plans.star_sql import REFINED_CTES, TOKENS, TRUSTED_CTES


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


MONTHLY_ORDERS_SQL = _with(TRUSTED_CTES, """
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month,
       count(*) AS orders, count(DISTINCT o.customer_key) AS buyers,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS paid
FROM t_orders o
LEFT JOIN (SELECT order_key, sum(payment_value) AS paid FROM t_payments
           WHERE order_key IS NOT NULL GROUP BY order_key) p ON p.order_key = o.order_key
GROUP BY 1, 2""")

DELIVERY_DELAY_BY_STATE_SQL = _with(TRUSTED_CTES, """
SELECT c.customer_state AS state, count(*) AS orders,
       avg(date_diff('second', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400.0) AS avg_days,
       avg(CASE WHEN o.order_delivered_customer_date >= o.order_estimated_delivery_date + INTERVAL 1 DAY
                THEN 1.0 ELSE 0.0 END) AS late_share
FROM t_orders o LEFT JOIN t_customers c ON c.customer_key = o.customer_key
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL AND o.customer_key IS NOT NULL
GROUP BY 1""")

REVIEW_SCORE_BY_LATENESS_SQL = _with(TRUSTED_CTES, """
SELECT CAST(greatest(-30, least(30, date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                                               CAST(o.order_delivered_customer_date AS DATE)))) AS INTEGER)
         AS days_late,
       count(*) AS reviews, avg(r.review_score) AS avg_score,
       avg(CASE WHEN r.review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM t_orders o JOIN t_reviews r ON r.order_key = o.order_key
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1""")

CATEGORY_REVENUE_SQL = _with(TRUSTED_CTES, """
SELECT p.product_category_name AS category, CAST(sum(i.quantity) AS BIGINT) AS units,
       CAST(sum(i.price * i.quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(i.freight_value * i.quantity) AS DECIMAL(38,2)) AS freight,
       count(DISTINCT i.order_key) AS orders
FROM t_items i JOIN t_products_k p ON p.product_key = i.product_key
WHERE i.order_key IS NOT NULL
GROUP BY 1""")

TOP_PRODUCTS_BY_UNITS_SQL = _with(TRUSTED_CTES, """
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_key) AS INTEGER) AS rank, product_key, category,
       units, orders
FROM (SELECT i.product_key, p.product_category_name AS category, CAST(sum(i.quantity) AS BIGINT) AS units,
             count(DISTINCT i.order_key) AS orders
      FROM t_items i JOIN t_products_k p ON p.product_key = i.product_key
      WHERE i.order_key IS NOT NULL GROUP BY 1, 2)
ORDER BY units DESC, product_key LIMIT 20""")

REPEAT_CUSTOMER_RATE_SQL = _with(TRUSTED_CTES, """
SELECT CAST(least(n, 10) AS INTEGER) AS orders_per_person, count(*) AS persons, CAST(sum(n) AS BIGINT) AS orders,
       sum(n) / sum(sum(n)) OVER () AS order_share
FROM (SELECT customer_key, count(*) AS n FROM t_orders WHERE customer_key IS NOT NULL GROUP BY 1)
GROUP BY 1""")

REVIEW_RESPONSE_TIME_SQL = _with(TRUSTED_CTES, """
SELECT review_score, count(*) AS reviews,
       avg(date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0) AS avg_hours,
       max(date_diff('second', review_creation_date, review_answer_timestamp) / 3600.0) AS max_hours,
       count(*) FILTER (WHERE review_answer_timestamp < review_creation_date) AS negative
FROM t_reviews GROUP BY 1""")

PAID_BY_TYPE_AND_STATUS_SQL = _with(REFINED_CTES, """
SELECT t.payment_type, s.status, count(*) AS payments, count(DISTINCT p.order_key) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS total_paid
FROM k_payments p JOIN t_orders o ON o.order_key = p.order_key
LEFT JOIN d_payment_type t ON t.payment_type_key = p.payment_type_key
LEFT JOIN d_status s ON s.status IS NOT DISTINCT FROM o.order_status
GROUP BY 1, 2""")

FANOUT_AUDIT_SQL = _with(REFINED_CTES, """
SELECT f.order_key, f.fact_rows, f.fact_payment_sum, p.paid_total, i.item_value,
       CASE WHEN p.paid_total = 0 THEN NULL
            ELSE CAST(f.fact_payment_sum AS DOUBLE) / CAST(p.paid_total AS DOUBLE) END AS inflation
FROM (SELECT order_key, count(*) AS fact_rows, CAST(sum(payment_value) AS DECIMAL(38,2)) AS fact_payment_sum
      FROM fact_rows GROUP BY 1) f
LEFT JOIN (SELECT order_key, CAST(sum(payment_value) AS DECIMAL(38,2)) AS paid_total FROM t_payments
           WHERE order_key IS NOT NULL GROUP BY 1) p ON p.order_key = f.order_key
LEFT JOIN (SELECT order_key, CAST(sum(unit_price * quantity) AS DECIMAL(38,2)) AS item_value FROM k_items
           WHERE order_key IS NOT NULL GROUP BY 1) i ON i.order_key = f.order_key""")

PUBLISH_TEXT_CLEANUP_SQL = _with(TRUSTED_CTES, """
SELECT customer_key, translate(customer_zip_code_prefix, '''"', '') AS zip_prefix,
       translate(customer_city, '''"', '') AS city, translate(customer_state, '''"', '') AS state
FROM t_customers""")

ORPHAN_ITEMS_SQL = """
WITH status AS (
  SELECT product_id, bool_or(product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
                             AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL) AS measured
  FROM shop_products GROUP BY 1
)
SELECT i.line_no, i.order_id, i.product_id,
       CASE WHEN s.measured IS NULL THEN 'unknown' ELSE 'removed' END AS reason, count(*) AS rows
FROM shop_order_items i LEFT JOIN status s ON s.product_id = i.product_id
WHERE s.measured IS NULL OR NOT s.measured
GROUP BY 1, 2, 3, 4"""

ORDER_ITEMS_LOOKUP_SQL = """
WITH top AS (
  SELECT order_id FROM shop_order_items GROUP BY 1 ORDER BY count(*) DESC, order_id LIMIT 1
)
SELECT row_number() OVER (ORDER BY line_no) AS seq, order_id, order_item_id, product_id, seller_id,
       shipping_limit_date, price, freight_value, line_no
FROM shop_order_items WHERE order_id IN (SELECT order_id FROM top)"""

MILESTONE_NULL_PATTERNS_SQL = """
WITH a AS (
  SELECT *, CASE WHEN order_approved_at IS NULL AND order_status = 'delivered'
                 THEN order_purchase_timestamp ELSE order_approved_at END AS a
  FROM shop_orders
)
SELECT order_status, order_approved_at IS NULL AS approved_missing,
       order_delivered_carrier_date IS NULL AS carrier_missing,
       order_delivered_customer_date IS NULL AS delivered_missing,
       count(*) AS orders,
       count(*) FILTER (WHERE a IS NULL OR order_approved_at IS NULL OR order_delivered_carrier_date IS NULL
                        OR order_delivered_customer_date IS NULL) AS repaired
FROM a GROUP BY 1, 2, 3, 4"""

SELLER_PERFORMANCE_SQL = "WITH " + TRUSTED_CTES + """,
units AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) AS rn
                 FROM shop_order_items) WHERE rn = 1
),
per_order AS (
  SELECT u.seller_id, u.order_id, count(*) AS units, sum(u.price) AS revenue,
         count(*) FILTER (WHERE o.order_delivered_carrier_date > u.shipping_limit_date) AS late,
         max(r.review_score) AS score
  FROM units u
  LEFT JOIN t_orders o ON o.order_id = u.order_id
  LEFT JOIN t_reviews r ON r.order_key = o.order_key AND r.order_key IS NOT NULL
  GROUP BY 1, 2
)
SELECT seller_id, CAST(sum(units) AS BIGINT) AS units, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(late) AS BIGINT) AS late_units,
       count(score) AS reviewed_orders, avg(score) AS avg_review_score
FROM per_order GROUP BY 1"""

CUSTOMER_ORDER_HISTORY_SQL = _with(TRUSTED_CTES, """
SELECT o.customer_key, min(o.order_purchase_timestamp) AS first_purchase,
       max(o.order_purchase_timestamp) AS last_purchase, count(*) AS orders,
       CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS paid,
       count(DISTINCT year(o.order_purchase_timestamp) * 12 + month(o.order_purchase_timestamp)) AS active_months
FROM t_orders o
LEFT JOIN (SELECT order_key, sum(payment_value) AS paid FROM t_payments
           WHERE order_key IS NOT NULL GROUP BY 1) p ON p.order_key = o.order_key
WHERE o.customer_key IS NOT NULL
GROUP BY 1""")

ALSO_BOUGHT_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM shop_order_items),
sizes AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, other_product_id) AS rank FROM pairs
)
SELECT product_id, rank, other_product_id, orders_together,
       orders_together * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (s.orders * o.orders) AS lift
FROM ranked JOIN sizes s USING (product_id) JOIN sizes o ON o.product_id = other_product_id
WHERE rank <= 5"""

COHORT_RETENTION_SQL = _with(TRUSTED_CTES, """,
active AS (
  SELECT DISTINCT customer_key, date_trunc('month', order_purchase_timestamp) AS month FROM t_orders WHERE customer_key IS NOT NULL
),
firsts AS (SELECT customer_key, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS size FROM firsts GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS persons, count(*) / any_value(size) AS retention
FROM active JOIN firsts USING (customer_key) JOIN sizes USING (cohort) GROUP BY 1, 2""")

COMPLAINT_WORDS_SQL = f"""
WITH written AS (
  SELECT line_no, any_value(review_score) AS score, any_value(review_comment_message) AS message FROM shop_reviews
  WHERE review_comment_message IS NOT NULL AND review_comment_message NOT IN {TOKENS} GROUP BY 1
),
words AS (
  SELECT score, unnest(list_distinct(regexp_extract_all(lower(message), '[\\p{{L}}\\p{{M}}]+'))) AS word FROM written
)
SELECT word, count(*) AS reviews, count(*) FILTER (WHERE score <= 2) AS low_reviews,
       count(*) FILTER (WHERE score <= 2) / count(*) AS low_share
FROM words GROUP BY 1"""

MARK_REDELIVERED_ROWS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{table}' AS table_name, line_no, CAST(n AS INTEGER) AS copy_no, n > 1 AS is_repeat
FROM (SELECT line_no, row_number() OVER (PARTITION BY line_no) AS n FROM {table})"""
                                                 for table in ("shop_payments", "shop_reviews", "shop_order_items"))

RFM_SCORES_SQL = _with(TRUSTED_CTES, """,
totals AS (
  SELECT o.customer_key, max(o.order_purchase_timestamp) AS last_purchase, count(*) AS orders,
         CAST(coalesce(sum(p.paid), 0) AS DECIMAL(38,2)) AS paid
  FROM t_orders o LEFT JOIN (SELECT order_key, sum(payment_value) AS paid FROM t_payments GROUP BY 1) p USING (order_key)
  WHERE o.customer_key IS NOT NULL GROUP BY 1
)
SELECT customer_key, last_purchase, orders, paid,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM totals""")

UNFINISHED_ORDERS_BY_DAY_SQL = """
WITH known AS (
  SELECT *, lower(trim(order_status)) AS status FROM shop_orders
  WHERE lower(trim(order_status)) NOT IN ('canceled', 'unavailable')
    AND NOT (lower(trim(order_status)) = 'delivered' AND order_delivered_customer_date IS NULL)
),
days AS (
  SELECT CAST(unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS DATE) AS day
  FROM known
),
opened AS (
  SELECT d.day, coalesce(order_delivered_carrier_date < d.day + 1, false) AS shipped, coalesce(order_approved_at < d.day + 1, false) AS approved,
         order_estimated_delivery_date::DATE <= d.day AS late
  FROM days d JOIN known k ON order_purchase_timestamp < d.day + 1
   AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= d.day + 1)
)
SELECT d.day, count(*) FILTER (WHERE NOT shipped AND NOT approved) AS to_approve, count(*) FILTER (WHERE NOT shipped AND approved) AS to_ship,
       count(*) FILTER (WHERE shipped) AS in_transit, count(*) FILTER (WHERE late) AS overdue
FROM days d LEFT JOIN opened o ON o.day = d.day GROUP BY 1"""

SALES_CUBE_SQL = _with(TRUSTED_CTES, """,
units AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) AS rn FROM shop_order_items) WHERE rn = 1
),
sales AS (
  SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, p.product_category_name AS category,
         c.customer_state AS state, u.price, u.freight_value, o.order_key, o.customer_key
  FROM units u JOIN t_orders o USING (order_id) LEFT JOIN t_products_k p USING (product_id) LEFT JOIN t_customers c USING (customer_key)
)
SELECT grouping(month) = 1 AS all_months, grouping(category) = 1 AS all_categories, grouping(state) = 1 AS all_states,
       month, category, state, count(*) AS units, CAST(sum(price) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(38,2)) AS freight, count(DISTINCT order_key) AS orders, count(DISTINCT customer_key) AS customers
FROM sales GROUP BY CUBE (month, category, state)""")

PUBLISH_WITH_QUARANTINE_SQL = _with(REFINED_CTES, """,
texts AS (
  SELECT 'dim_customer' AS table_name, 'zip_prefix' AS column_name, customer_key AS key_value, customer_zip_code_prefix AS value, 200 AS size,
         line_no FROM t_customers
  UNION ALL SELECT 'dim_customer', 'city', customer_key, customer_city, 50, line_no FROM t_customers
  UNION ALL SELECT 'dim_customer', 'state', customer_key, customer_state, 2, line_no FROM t_customers
  UNION ALL SELECT 'dim_product', 'category', product_key, product_category_name, 100, line_no FROM t_products_k
  UNION ALL SELECT 'dim_order_status', 'status', status_key, status, 20, (SELECT min(line_no) FROM t_orders WHERE order_status = status) FROM d_status
  UNION ALL SELECT 'dim_payment_type', 'payment_type', payment_type_key, d.payment_type, 20,
         (SELECT min(line_no) FROM t_payments p WHERE p.payment_type = d.payment_type) FROM d_payment_type d
)
SELECT table_name, column_name, key_value, translate(value, '''"', '') AS value, line_no
FROM texts WHERE length(translate(value, '''"', '')) > size""")
