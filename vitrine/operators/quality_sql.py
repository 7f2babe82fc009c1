"""Reference SQL (DuckDB) for the data-quality profiles, written table by
table from the schema registry as plain UNION ALL queries."""

from __future__ import annotations

from vitrine import schemas
from vitrine.operators.quality import RELATIONS

# Surrounding whitespace: ASCII whitespace, vertical tab, next-line and the
# Unicode space separators.
_WS = r"[\s\x0B\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


LAYER_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, count(*) AS row_count, "
    f"CAST({len(t.columns)} AS INTEGER) AS column_count FROM {t.name}"
    for t in schemas.SOURCE_TABLES
)

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows, "
    f"CASE WHEN count(*) = 0 THEN NULL "
    f"ELSE 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) END AS pct FROM {t.name}"
    for t in schemas.SOURCE_TABLES
    for c in t.columns
)

BLANK_TEXT_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {_strip(c)} = '') AS blank_rows, "
    f"count(*) FILTER (WHERE lower({_strip(c)}) = 'nan') AS nan_rows, "
    f"count(*) FILTER (WHERE {_strip(c)} <> '' AND {_strip(c)} <> {c}) AS padded_rows, "
    f"count(*) AS total_rows FROM {t.name}"
    for t in schemas.SOURCE_TABLES
    for c in t.string_columns
)

NULL_KEY_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t.name}' AS table_name, '{t.first_column}' AS first_column, "
    f"count(*) FILTER (WHERE {t.first_column} IS NULL) AS null_rows, count(*) AS total_rows "
    f"FROM {t.name}"
    for t in schemas.SOURCE_TABLES
)


def _key_sql(t: schemas.SourceTable) -> str:
    cols = ", ".join(t.key)
    any_null = " OR ".join(f"{c} IS NULL" for c in t.key)
    return f"""SELECT '{t.name}' AS table_name, '{",".join(t.key)}' AS key_columns,
       (SELECT count(*) FROM {t.name} WHERE {any_null}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT {cols} FROM {t.name} WHERE NOT ({any_null})
                              GROUP BY {cols} HAVING count(*) > 1)) AS duplicate_keys,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {t.name} WHERE NOT ({any_null})
                              GROUP BY {cols} HAVING count(*) > 1)) AS duplicate_rows"""


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(_key_sql(t) for t in schemas.KEYED_TABLES)

ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS count FROM order_headers
GROUP BY order_status ORDER BY count DESC, order_status ASC NULLS LAST"""

ZIP_STATE_CONFLICTS_SQL = """
WITH g AS (
  SELECT lpad(geolocation_zip_code_prefix, 5, '0') AS zip, upper(trim(geolocation_state)) AS st
  FROM geolocation
),
per_state AS (
  SELECT zip, st, count(*) AS n FROM g WHERE st IS NOT NULL GROUP BY zip, st
),
conflicted AS (
  SELECT zip FROM per_state GROUP BY zip HAVING count(*) >= 2
)
SELECT c.zip AS zip_code_prefix,
       (SELECT string_agg(st, ',' ORDER BY st) FROM per_state p WHERE p.zip IS NOT DISTINCT FROM c.zip) AS states,
       (SELECT count(*) FROM g WHERE g.zip IS NOT DISTINCT FROM c.zip) AS points,
       (SELECT n FROM per_state p WHERE p.zip IS NOT DISTINCT FROM c.zip ORDER BY n DESC, st LIMIT 1) AS top_state_points
FROM conflicted c"""


def _relation_sql(child: str, ccol: str, parent: str, pcol: str, as_zip: bool) -> str:
    cref = f"lpad({ccol}, 5, '0')" if as_zip else ccol
    pref = f"lpad({pcol}, 5, '0')" if as_zip else pcol
    return f"""SELECT '{child}.{ccol}->{parent}.{pcol}' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE {cref} IS NULL) AS null_refs,
       count(*) FILTER (WHERE {cref} IS NOT NULL
                        AND {cref} NOT IN (SELECT {pref} FROM {parent} WHERE {pref} IS NOT NULL))
         AS orphan_rows
FROM {child}"""


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_relation_sql(*r) for r in RELATIONS)

INVALID_DATE_ORDERS_SQL = """
WITH o AS (SELECT *, lower(trim(order_status)) AS st FROM order_headers)
SELECT order_id, 'delivered_before_purchase' AS issue, st AS order_status, order_purchase_timestamp
FROM o WHERE order_delivered_customer_date < order_purchase_timestamp
UNION ALL
SELECT order_id, 'delivered_without_date', st, order_purchase_timestamp
FROM o WHERE st = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, 'date_without_delivery', st, order_purchase_timestamp
FROM o WHERE order_delivered_customer_date IS NOT NULL AND st IS DISTINCT FROM 'delivered'
  AND st IS NOT NULL
UNION ALL
SELECT order_id, 'approved_before_purchase', st, order_purchase_timestamp
FROM o WHERE order_approved_at < order_purchase_timestamp"""

REVIEW_ID_REUSE_SQL = """
SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS review_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews r2
                                         WHERE r2.review_id = r.review_id)) AS exact_repeats
FROM order_reviews r
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING count(*) > 1"""

BRONZE_QUALITY_PROFILE_SQL = """
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, 'null' AS check_type,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS bad_rows, count(*) AS total_rows,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_approved_at IS NULL) / count(*) END AS pct
FROM order_headers
UNION ALL
SELECT 'order_headers', 'order_delivered_carrier_date', 'null',
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL), count(*),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) / count(*) END
FROM order_headers
UNION ALL
SELECT 'order_headers', 'order_delivered_customer_date', 'null',
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL), count(*),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE order_delivered_customer_date IS NULL) / count(*) END
FROM order_headers
UNION ALL
SELECT 'order_reviews', 'review_comment_message', 'blank',
       count(*) FILTER (WHERE review_comment_message IS NULL OR trim(review_comment_message) = ''),
       count(*),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE review_comment_message IS NULL OR trim(review_comment_message) = '') / count(*) END
FROM order_reviews
UNION ALL
SELECT 'products', 'product_category_name', 'null',
       count(*) FILTER (WHERE product_category_name IS NULL), count(*),
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE product_category_name IS NULL) / count(*) END
FROM products"""
