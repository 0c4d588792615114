"""Reference SQL for the trusted and refined tables, written for DuckDB.

Each constant states, in plain single-machine SQL over the six raw tables
(registered as views under their own names), what the matching Spark job
returns. Tests run both and compare; the Spark jobs never use this SQL.
Gapless keys are written here as global ``row_number`` windows, which is
exactly what the jobs avoid at scale.
"""

# Missing-value tokens, matched exactly (same list as ``functions.text.NULL_TOKENS``).
TOKENS = ("('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', "
          "'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')")


def _tok(col: str) -> str:
    return f"CASE WHEN {col} IN {TOKENS} THEN NULL ELSE {col} END"


def _fill(col: str, default: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN {TOKENS} THEN '{default}' ELSE {col} END"


SENTINEL = "TIMESTAMP '1900-12-31 00:00:00'"
MEASURED = ("product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL "
            "AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL")

TRUSTED_CTES = f"""
persons AS (
  SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, line_no,
         row_number() OVER (ORDER BY line_no) AS customer_key
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY line_no) AS rn
        FROM shop_customers) WHERE rn = 1
),
t_customers AS (
  SELECT customer_key, {_tok('customer_zip_code_prefix')} AS customer_zip_code_prefix,
         {_tok('customer_city')} AS customer_city, {_tok('customer_state')} AS customer_state, line_no
  FROM persons
),
crosswalk AS (
  SELECT c.customer_id, p.customer_key, c.line_no = p.line_no AS is_first
  FROM shop_customers c JOIN persons p ON c.customer_unique_id IS NOT DISTINCT FROM p.customer_unique_id
),
t_orders AS (
  SELECT row_number() OVER (ORDER BY o.line_no) AS order_key, o.order_id, x.customer_key,
         {_tok('o.order_status')} AS order_status, o.order_purchase_timestamp, o.order_approved_at,
         o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
         o.line_no
  FROM shop_orders o LEFT JOIN crosswalk x ON o.customer_id = x.customer_id
),
t_payments AS (
  SELECT row_number() OVER (ORDER BY p.line_no) AS payment_id, o.order_key, p.payment_sequential,
         {_tok('p.payment_type')} AS payment_type, p.payment_installments, p.payment_value, p.line_no
  FROM shop_payments p LEFT JOIN t_orders o ON p.order_id = o.order_id
),
t_reviews AS (
  SELECT row_number() OVER (ORDER BY r.line_no) AS review_id, o.order_key, r.review_score,
         {_fill('r.review_comment_title', 'Sem Titulo')} AS review_comment_title,
         {_fill('r.review_comment_message', 'Sem Comentários')} AS review_comment_message,
         r.review_creation_date, r.review_answer_timestamp, r.line_no
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_no) AS rn FROM shop_reviews) r
  LEFT JOIN t_orders o ON r.order_id = o.order_id
  WHERE r.rn = 1
),
t_products_k AS (
  SELECT row_number() OVER (ORDER BY line_no) AS product_key, product_id,
         {_fill('product_category_name', 'outros')} AS product_category_name,
         CAST(coalesce(product_name_lenght, 0) AS BIGINT) AS product_name_lenght,
         CAST(coalesce(product_description_lenght, 0) AS BIGINT) AS product_description_lenght,
         CAST(coalesce(product_photos_qty, 0) AS BIGINT) AS product_photos_qty,
         CAST(product_weight_g AS BIGINT) AS product_weight_g,
         CAST(product_length_cm AS BIGINT) AS product_length_cm,
         CAST(product_height_cm AS BIGINT) AS product_height_cm,
         CAST(product_width_cm AS BIGINT) AS product_width_cm, line_no
  FROM shop_products WHERE {MEASURED}
),
t_items AS (
  SELECT o.order_key, g.product_key, g.shipping_limit_date, g.price, g.freight_value, g.quantity, g.line_no
  FROM (SELECT i.*, k.product_key,
               count(*) OVER (PARTITION BY i.order_id, k.product_key) AS quantity,
               row_number() OVER (PARTITION BY i.order_id, k.product_key ORDER BY i.line_no) AS rn
        FROM shop_order_items i JOIN t_products_k k ON i.product_id = k.product_id) g
  LEFT JOIN t_orders o ON g.order_id = o.order_id
  WHERE g.rn = 1
)"""

REFINED_CTES = TRUSTED_CTES + f""",
repaired_a AS (
  SELECT *, CASE WHEN order_approved_at IS NULL AND order_status IS NOT DISTINCT FROM 'delivered'
                 THEN order_purchase_timestamp ELSE order_approved_at END AS a
  FROM t_orders
),
repaired AS (
  SELECT order_key, order_id, customer_key, order_status, order_purchase_timestamp,
         coalesce(a, {SENTINEL}) AS order_approved_at,
         CASE WHEN a IS NULL OR order_delivered_carrier_date IS NULL THEN {SENTINEL}
              ELSE order_delivered_carrier_date END AS order_delivered_carrier_date,
         CASE WHEN a IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL
              THEN {SENTINEL} ELSE order_delivered_customer_date END AS order_delivered_customer_date,
         order_estimated_delivery_date, line_no
  FROM repaired_a
),
date_stack AS (
  SELECT CAST(order_purchase_timestamp AS DATE) AS d, 0 AS ci, line_no FROM repaired
  UNION ALL SELECT CAST(order_approved_at AS DATE), 1, line_no FROM repaired
  UNION ALL SELECT CAST(order_delivered_carrier_date AS DATE), 2, line_no FROM repaired
  UNION ALL SELECT CAST(order_delivered_customer_date AS DATE), 3, line_no FROM repaired
  UNION ALL SELECT CAST(order_estimated_delivery_date AS DATE), 4, line_no FROM repaired
  UNION ALL SELECT CAST(review_creation_date AS DATE), 5, line_no FROM t_reviews
  UNION ALL SELECT CAST(review_answer_timestamp AS DATE), 6, line_no FROM t_reviews
  UNION ALL SELECT CAST(shipping_limit_date AS DATE), 7, line_no FROM t_items
),
d_date AS (
  SELECT row_number() OVER (ORDER BY pos) - 1 AS date_key, CAST(day(d) AS INTEGER) AS day,
         CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, d
  FROM (SELECT d, min(ci * 1000000000000 + line_no) AS pos FROM date_stack GROUP BY d)
),
time_stack AS (
  SELECT order_purchase_timestamp AS ts, 0 AS ci, line_no FROM repaired
  UNION ALL SELECT order_approved_at, 1, line_no FROM repaired
  UNION ALL SELECT order_delivered_carrier_date, 2, line_no FROM repaired
  UNION ALL SELECT order_delivered_customer_date, 3, line_no FROM repaired
  UNION ALL SELECT order_estimated_delivery_date, 4, line_no FROM repaired
  UNION ALL SELECT review_answer_timestamp, 5, line_no FROM t_reviews
  UNION ALL SELECT review_creation_date, 6, line_no FROM t_reviews
  UNION ALL SELECT shipping_limit_date, 7, line_no FROM t_items
),
numbered_stamps AS (
  SELECT ts, row_number() OVER (ORDER BY pos) - 1 AS n
  FROM (SELECT ts, min(ci * 1000000000000 + line_no) AS pos FROM time_stack GROUP BY ts)
),
d_time AS (
  SELECT min(n) AS time_key, CAST(hour(ts) AS INTEGER) AS hour, CAST(minute(ts) AS INTEGER) AS minute,
         CAST(second(ts) AS INTEGER) AS second
  FROM numbered_stamps GROUP BY hour(ts), minute(ts), second(ts)
),
d_payment_type AS (
  SELECT row_number() OVER (ORDER BY min(line_no)) AS payment_type_key, payment_type
  FROM t_payments GROUP BY payment_type
),
d_status AS (
  SELECT row_number() OVER (ORDER BY min(line_no)) AS status_key, order_status AS status
  FROM t_orders GROUP BY order_status
),
d_review AS (
  SELECT row_number() OVER (ORDER BY min(line_no)) AS review_key, review_comment_title AS title,
         review_comment_message AS message
  FROM t_reviews GROUP BY review_comment_title, review_comment_message
),
k_payments AS (
  SELECT p.payment_id, p.order_key, t.payment_type_key, p.payment_value,
         p.payment_sequential AS payment_sequence, p.payment_installments AS installments
  FROM t_payments p LEFT JOIN d_payment_type t ON p.payment_type IS NOT DISTINCT FROM t.payment_type
),
k_orders AS (
  SELECT o.order_key, o.customer_key, s.status_key,
         dp.date_key AS purchase_date_key, tp.time_key AS purchase_time_key,
         da.date_key AS approved_date_key, ta.time_key AS approved_time_key,
         dc.date_key AS carrier_date_key, tc.time_key AS carrier_time_key,
         dd.date_key AS delivered_date_key, td.time_key AS delivered_time_key,
         de.date_key AS estimated_date_key
  FROM repaired o
  LEFT JOIN d_status s ON o.order_status IS NOT DISTINCT FROM s.status
  LEFT JOIN d_date dp ON CAST(o.order_purchase_timestamp AS DATE) IS NOT DISTINCT FROM dp.d
  LEFT JOIN d_time tp ON hour(o.order_purchase_timestamp) IS NOT DISTINCT FROM tp.hour
       AND minute(o.order_purchase_timestamp) IS NOT DISTINCT FROM tp.minute
       AND second(o.order_purchase_timestamp) IS NOT DISTINCT FROM tp.second
  LEFT JOIN d_date da ON CAST(o.order_approved_at AS DATE) IS NOT DISTINCT FROM da.d
  LEFT JOIN d_time ta ON hour(o.order_approved_at) IS NOT DISTINCT FROM ta.hour
       AND minute(o.order_approved_at) IS NOT DISTINCT FROM ta.minute
       AND second(o.order_approved_at) IS NOT DISTINCT FROM ta.second
  LEFT JOIN d_date dc ON CAST(o.order_delivered_carrier_date AS DATE) IS NOT DISTINCT FROM dc.d
  LEFT JOIN d_time tc ON hour(o.order_delivered_carrier_date) IS NOT DISTINCT FROM tc.hour
       AND minute(o.order_delivered_carrier_date) IS NOT DISTINCT FROM tc.minute
       AND second(o.order_delivered_carrier_date) IS NOT DISTINCT FROM tc.second
  LEFT JOIN d_date dd ON CAST(o.order_delivered_customer_date AS DATE) IS NOT DISTINCT FROM dd.d
  LEFT JOIN d_time td ON hour(o.order_delivered_customer_date) IS NOT DISTINCT FROM td.hour
       AND minute(o.order_delivered_customer_date) IS NOT DISTINCT FROM td.minute
       AND second(o.order_delivered_customer_date) IS NOT DISTINCT FROM td.second
  LEFT JOIN d_date de ON CAST(o.order_estimated_delivery_date AS DATE) IS NOT DISTINCT FROM de.d
),
k_items AS (
  SELECT i.line_no, i.order_key, i.product_key, ds.date_key AS ship_limit_date_key,
         ts.time_key AS ship_limit_time_key, i.price AS unit_price, i.freight_value, i.quantity
  FROM t_items i
  LEFT JOIN d_date ds ON CAST(i.shipping_limit_date AS DATE) IS NOT DISTINCT FROM ds.d
  LEFT JOIN d_time ts ON hour(i.shipping_limit_date) IS NOT DISTINCT FROM ts.hour
       AND minute(i.shipping_limit_date) IS NOT DISTINCT FROM ts.minute
       AND second(i.shipping_limit_date) IS NOT DISTINCT FROM ts.second
),
k_reviews AS (
  SELECT r.review_id, r.order_key, v.review_key, r.review_score,
         dcr.date_key AS review_created_date_key, tcr.time_key AS review_created_time_key,
         tan.time_key AS review_answered_time_key
  FROM t_reviews r
  LEFT JOIN d_review v ON r.review_comment_title = v.title AND r.review_comment_message = v.message
  LEFT JOIN d_date dcr ON CAST(r.review_creation_date AS DATE) IS NOT DISTINCT FROM dcr.d
  LEFT JOIN d_time tcr ON hour(r.review_creation_date) IS NOT DISTINCT FROM tcr.hour
       AND minute(r.review_creation_date) IS NOT DISTINCT FROM tcr.minute
       AND second(r.review_creation_date) IS NOT DISTINCT FROM tcr.second
  LEFT JOIN d_time tan ON hour(r.review_answer_timestamp) IS NOT DISTINCT FROM tan.hour
       AND minute(r.review_answer_timestamp) IS NOT DISTINCT FROM tan.minute
       AND second(r.review_answer_timestamp) IS NOT DISTINCT FROM tan.second
),
qualifying AS (
  SELECT * FROM k_orders
  WHERE customer_key IS NOT NULL
    AND order_key IN (SELECT order_key FROM t_reviews WHERE order_key IS NOT NULL)
),
fact_rows AS (
  SELECT row_number() OVER (ORDER BY q.order_key, p.payment_id, i.line_no) AS fact_key, q.order_key,
         q.status_key, q.customer_key, p.payment_type_key, i.product_key, q.purchase_date_key,
         q.purchase_time_key, q.approved_date_key, q.approved_time_key, p.payment_value,
         p.payment_sequence, p.installments, i.unit_price, i.quantity, i.freight_value,
         q.carrier_date_key, q.carrier_time_key, q.delivered_date_key, q.delivered_time_key,
         q.estimated_date_key, i.ship_limit_date_key, i.ship_limit_time_key
  FROM qualifying q
  JOIN k_payments p ON p.order_key = q.order_key
  JOIN k_items i ON i.order_key = q.order_key
)"""

FACT_CORE_COLUMNS = ("fact_key, status_key, customer_key, payment_type_key, product_key, purchase_date_key, "
                     "purchase_time_key, approved_date_key, approved_time_key, payment_value, payment_sequence, "
                     "installments, unit_price, quantity, freight_value")


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


TRUSTED_CUSTOMERS_SQL = _with(TRUSTED_CTES, "SELECT * FROM t_customers")
CUSTOMER_CROSSWALK_SQL = _with(TRUSTED_CTES, "SELECT * FROM crosswalk")
TRUSTED_ORDERS_SQL = _with(TRUSTED_CTES, "SELECT * FROM t_orders")
TRUSTED_PAYMENTS_SQL = _with(TRUSTED_CTES, "SELECT * FROM t_payments")
TRUSTED_REVIEWS_SQL = _with(TRUSTED_CTES, "SELECT * FROM t_reviews")
TRUSTED_PRODUCTS_SQL = _with(TRUSTED_CTES, "SELECT * EXCLUDE (product_id) FROM t_products_k")
TRUSTED_ITEMS_SQL = _with(TRUSTED_CTES, "SELECT * FROM t_items")

REPAIR_MILESTONES_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN order_approved_at IS NULL AND order_status = 'delivered'
                 THEN order_purchase_timestamp ELSE order_approved_at END AS a
  FROM shop_orders
)
SELECT order_id, order_status, order_purchase_timestamp, coalesce(a, {SENTINEL}) AS order_approved_at,
       CASE WHEN a IS NULL OR order_delivered_carrier_date IS NULL THEN {SENTINEL}
            ELSE order_delivered_carrier_date END AS order_delivered_carrier_date,
       CASE WHEN a IS NULL OR order_delivered_carrier_date IS NULL OR order_delivered_customer_date IS NULL
            THEN {SENTINEL} ELSE order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date, line_no
FROM a"""

DIM_DATE_SQL = _with(REFINED_CTES, "SELECT date_key, day, month, year FROM d_date")
DIM_TIME_SQL = _with(REFINED_CTES, "SELECT * FROM d_time")
DIM_CUSTOMER_SQL = _with(TRUSTED_CTES, """SELECT customer_key, customer_zip_code_prefix AS zip_prefix,
       customer_city AS city, customer_state AS state FROM t_customers""")
DIM_PAYMENT_TYPE_SQL = _with(REFINED_CTES, "SELECT * FROM d_payment_type")
DIM_ORDER_STATUS_SQL = _with(REFINED_CTES, "SELECT * FROM d_status")
DIM_PRODUCT_SQL = _with(TRUSTED_CTES, "SELECT product_key, product_category_name AS category FROM t_products_k")
DIM_PRODUCT_WIDE_SQL = _with(TRUSTED_CTES, """SELECT product_key, product_category_name AS category,
       product_photos_qty AS photos_qty, product_weight_g AS weight_g, product_length_cm AS length_cm,
       product_height_cm AS height_cm, product_width_cm AS width_cm FROM t_products_k""")
DIM_REVIEW_SQL = _with(REFINED_CTES, "SELECT * FROM d_review")
KEYED_PAYMENTS_SQL = _with(REFINED_CTES, "SELECT * FROM k_payments")
KEYED_ORDERS_SQL = _with(REFINED_CTES, "SELECT * FROM k_orders")
KEYED_ITEMS_SQL = _with(REFINED_CTES, "SELECT * FROM k_items")
KEYED_REVIEWS_SQL = _with(REFINED_CTES, "SELECT * FROM k_reviews")
FACT_ORDERS_SQL = _with(REFINED_CTES, f"SELECT {FACT_CORE_COLUMNS} FROM fact_rows")
FACT_ORDERS_WIDE_SQL = _with(REFINED_CTES, f"""
SELECT {FACT_CORE_COLUMNS}, f.carrier_date_key, f.carrier_time_key, f.delivered_date_key, f.delivered_time_key,
       f.estimated_date_key, f.ship_limit_date_key, f.ship_limit_time_key, r.review_key, r.review_score,
       r.review_created_date_key, r.review_created_time_key, r.review_answered_time_key
FROM fact_rows f JOIN k_reviews r ON r.order_key = f.order_key""")

CUSTOMER_ADDRESS_HISTORY_SQL = _with(TRUSTED_CTES, f""",
placed AS (
  SELECT x.customer_key, o.order_purchase_timestamp AS ts, o.line_no, {_tok('c.customer_zip_code_prefix')} AS zip_prefix,
         {_tok('c.customer_city')} AS city, {_tok('c.customer_state')} AS state
  FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id JOIN crosswalk x ON o.customer_id = x.customer_id
),
changes AS (
  SELECT *, row_number() OVER w = 1 OR lag(zip_prefix) OVER w IS DISTINCT FROM zip_prefix
            OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state AS is_new
  FROM placed WINDOW w AS (PARTITION BY customer_key ORDER BY ts, line_no)
),
numbered AS (
  SELECT *, sum(CAST(is_new AS INTEGER)) OVER (PARTITION BY customer_key ORDER BY ts, line_no) AS version FROM changes
),
versions AS (  -- the address is the same throughout a version
  SELECT customer_key, CAST(version AS INTEGER) AS version, zip_prefix, city, state, min(ts) AS valid_from, count(*) AS orders
  FROM numbered GROUP BY ALL
)
SELECT customer_key, version, zip_prefix, city, state, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(version) OVER w IS NULL AS is_current, orders
FROM versions WINDOW w AS (PARTITION BY customer_key ORDER BY version)""")

SELLER_DIMENSION_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no) AS seller_key, seller_id, {_tok('seller_zip_code_prefix')} AS zip_prefix,
       {_tok('seller_city')} AS city, {_tok('seller_state')} AS state
FROM shop_sellers"""

LOCATION_DIMENSION_SQL = f"""
WITH addresses AS (
  SELECT customer_zip_code_prefix AS zip_prefix, customer_city AS city, customer_state AS state FROM shop_customers
  UNION ALL SELECT seller_zip_code_prefix, seller_city, seller_state FROM shop_sellers
),
letters AS (
  SELECT *, regexp_replace(strip_accents(lower({_tok('city')})), '[\\p{{M}}''"]+', '', 'g') AS text FROM addresses
),
plain AS (
  SELECT zip_prefix, nullif(trim(regexp_replace(text, '[\\s\\p{{Z}}]+', ' ', 'g')), '') AS city,
         CASE WHEN regexp_full_match(upper(trim(state)), '[A-Z][A-Z]') THEN upper(trim(state)) END AS state
  FROM letters
),
cities AS (
  SELECT *, row_number() OVER (PARTITION BY zip_prefix ORDER BY n DESC, city) AS rank
  FROM (SELECT zip_prefix, city, count(*) AS n FROM plain WHERE city IS NOT NULL GROUP BY 1, 2)
),
states AS (
  SELECT *, row_number() OVER (PARTITION BY zip_prefix ORDER BY n DESC, state) AS rank
  FROM (SELECT zip_prefix, state, count(*) AS n FROM plain WHERE state IS NOT NULL GROUP BY 1, 2)
)
SELECT a.zip_prefix, c.city, s.state, a.addresses
FROM (SELECT zip_prefix, count(*) AS addresses FROM plain GROUP BY 1) a
LEFT JOIN cities c ON c.zip_prefix = a.zip_prefix AND c.rank = 1
LEFT JOIN states s ON s.zip_prefix = a.zip_prefix AND s.rank = 1"""

FACT_ORDERS_BY_MONTH_SQL = _with(REFINED_CTES, f""",
grain AS (
  SELECT row_number() OVER (ORDER BY q.order_key, p.payment_id, i.line_no) AS fact_key, p.payment_id
  FROM qualifying q JOIN k_payments p USING (order_key) JOIN k_items i USING (order_key)
)
SELECT {FACT_CORE_COLUMNS}, order_key, payment_id, d.year AS purchase_year, d.month AS purchase_month
FROM fact_rows JOIN grain USING (fact_key) JOIN d_date d ON d.date_key = purchase_date_key""")

ORDERS_MISSING_FROM_FACT_SQL = _with(REFINED_CTES, """
SELECT o.order_key, o.order_id, o.order_status, o.customer_key IS NULL AS no_customer,
       o.order_key NOT IN (SELECT order_key FROM t_payments WHERE order_key IS NOT NULL) AS no_payment,
       o.order_key NOT IN (SELECT order_key FROM t_items WHERE order_key IS NOT NULL) AS no_item,
       o.order_key NOT IN (SELECT order_key FROM t_reviews WHERE order_key IS NOT NULL) AS no_review,
       CAST(coalesce((SELECT sum(payment_value) FROM t_payments p WHERE p.order_key = o.order_key), 0) AS DECIMAL(38,2)) AS paid
FROM t_orders o WHERE o.order_key NOT IN (SELECT order_key FROM fact_rows)""")

FACT_ITEM_SALES_SQL = _with(REFINED_CTES, """,
units AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) AS rn FROM shop_order_items)
  WHERE rn = 1
)
SELECT k.order_key, u.order_item_id, p.product_key, s.seller_key, k.customer_key, k.status_key, k.purchase_date_key, u.price,
       u.freight_value
FROM units u JOIN t_orders o USING (order_id) JOIN k_orders k USING (order_key) LEFT JOIN t_products_k p USING (product_id)
LEFT JOIN (SELECT seller_id, row_number() OVER (ORDER BY line_no) AS seller_key FROM shop_sellers) s USING (seller_id)""")

CUSTOMER_DATA_ERASURE_SQL = _with(REFINED_CTES, """,
active AS (SELECT DISTINCT customer_key FROM t_orders
           WHERE customer_key IS NOT NULL AND order_purchase_timestamp >= TIMESTAMP '2017-07-01'),
texts AS (SELECT o.customer_key, count(*) AS n FROM t_reviews r JOIN t_orders o USING (order_key)
          WHERE r.review_comment_title <> 'Sem Titulo' OR r.review_comment_message <> 'Sem Comentários' GROUP BY 1),
sold AS (SELECT customer_key, count(*) AS n FROM fact_rows GROUP BY 1)
SELECT c.customer_key, a.customer_key IS NULL AS erased,
       CASE WHEN a.customer_key IS NOT NULL THEN c.customer_zip_code_prefix END AS zip_prefix,
       CASE WHEN a.customer_key IS NOT NULL THEN c.customer_city END AS city,
       CASE WHEN a.customer_key IS NOT NULL THEN c.customer_state END AS state, coalesce(s.n, 0) AS fact_rows,
       CASE WHEN a.customer_key IS NOT NULL THEN coalesce(t.n, 0) ELSE 0 END AS review_texts
FROM t_customers c LEFT JOIN active a USING (customer_key) LEFT JOIN texts t USING (customer_key) LEFT JOIN sold s USING (customer_key)""")
