"""Independent SQL definitions of the parsed exports, for checking the jobs.

DuckDB dialect, over the input tables registered as views under their own
names. Each job module composes these into the SQL of what its job
returns; the test suite runs that SQL in DuckDB and compares the results
with the Spark job's rows.
"""

# Raw order lines split by position: quotes deleted, commas split, trailing
# empty fields dropped (an all-comma line gives an empty list).
ORDER_FIELDS_CTE = """
order_fields AS (
  SELECT file_name, line_no, line,
         CASE WHEN rtrim(replace(line, '"', ''), ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(replace(line, '"', ''), ','), ',') END AS fields
  FROM order_export)"""

# Typed order rows: user field 3, item field 5, date field 8 when all digits.
PARSED_ORDERS_CTE = ORDER_FIELDS_CTE + """,
parsed_orders AS (
  SELECT file_name, line_no, line, fields[4] AS user_id, fields[6] AS item_id,
         CASE WHEN regexp_full_match(fields[9], '[0-9]+') THEN TRY_CAST(fields[9] AS BIGINT) END AS dt,
         len(fields) >= 9 AS complete
  FROM order_fields)"""

# Distinct product codes: field 0 of each product line, '' for a line without fields.
CATALOG_CTE = """
catalog AS (
  SELECT DISTINCT coalesce(
           CASE WHEN rtrim(replace(line, '"', ''), ',') = '' THEN NULL
                ELSE string_split(rtrim(replace(line, '"', ''), ','), ',')[1] END, '') AS item_id
  FROM product_export)"""

# Catalogue orders collapsed to (user, item) with the latest date.
PAIRS_CTE = PARSED_ORDERS_CTE + "," + CATALOG_CTE + """,
catalog_orders AS (
  SELECT user_id, item_id, dt FROM parsed_orders
  WHERE item_id IN (SELECT item_id FROM catalog)),
pairs AS (
  SELECT user_id, item_id, max(dt) AS dt FROM catalog_orders
  WHERE user_id IS NOT NULL GROUP BY user_id, item_id)"""

# Present-item orders of the raw export.
PRESENT_ORDERS_CTE = PARSED_ORDERS_CTE + """,
present_orders AS (
  SELECT user_id, item_id, dt, complete FROM parsed_orders WHERE coalesce(item_id, '') <> '')"""

# Profile lines split on commas with trailing empty fields dropped.
LABEL_FIELDS_CTE = """
label_fields AS (
  SELECT line,
         CASE WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS fields
  FROM user_labels)"""

# Per-user training row counts.
TRAIN_ACTIVITY_CTE = """
train_activity AS (
  SELECT user_id, count(*) AS n_rows FROM train_rows GROUP BY user_id)"""

# Aligned split: users with 2+ train rows that also have test rows.
ALIGNED_CTE = TRAIN_ACTIVITY_CTE + """,
keep_users AS (
  SELECT user_id FROM train_activity
  WHERE n_rows >= 2 AND user_id IN (SELECT user_id FROM test_rows)),
aligned_train AS (
  SELECT user_id, item_id, dt FROM train_rows WHERE user_id IN (SELECT user_id FROM keep_users)),
aligned_test AS (
  SELECT user_id, item_id, dt FROM test_rows WHERE user_id IN (SELECT user_id FROM aligned_train))"""

# One vector per item: the greatest, compared element by element.
VECTOR_TABLE_CTE = """
vector_table AS (
  SELECT item_id, max(vec) AS vec FROM item_vectors GROUP BY item_id)"""
