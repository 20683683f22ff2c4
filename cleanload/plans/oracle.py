"""Plain SQL (DuckDB dialect) stating what each query returns.

Each constant is an independent restatement of one query over the tables
registered as views under their own names; the tests run both and compare
every cell.  Queries whose output depends on run time (load stamps, run ids,
error texts) or is approximate have no SQL here.
"""

from __future__ import annotations

from ..functions import cleanse_sql as S

CUSTOMER_COLS = "customer_id, first_name, last_name, email, phone, city, state, created_date"
ORDER_COLS = "order_id, customer_id, order_date, order_amount, order_status"
WIDTHS = (("first_name", 50), ("last_name", 50), ("email", 100), ("phone", 20), ("city", 50),
          ("state", 2))

CLEANSE_CUSTOMERS_SQL = f"SELECT {S.customer_select()} FROM legacy_customers"

CLEANSE_ORDERS_SQL = f"SELECT {S.order_select()} FROM legacy_orders"

SQL_CLEANSER_FUNCTIONS_SQL = f"""
SELECT customer_id, {S.proper_case('first_name')} AS first_name_proper,
       {S.proper_case('last_name')} AS last_name_proper, {S.format_phone('phone')} AS phone_formatted
FROM legacy_customers"""

NULL_PROFILE_SQL = """
SELECT * FROM
 (SELECT count_if(first_name IS NULL)::BIGINT AS null_first_name,
         count_if(last_name IS NULL)::BIGINT AS null_last_name,
         count_if(email IS NULL)::BIGINT AS null_email,
         count_if(phone IS NULL)::BIGINT AS null_phone,
         count_if(city IS NULL)::BIGINT AS null_city,
         count_if(state IS NULL)::BIGINT AS null_state,
         count_if(created_date IS NULL)::BIGINT AS null_created_date FROM legacy_customers) c,
 (SELECT count_if(customer_id IS NULL)::BIGINT AS null_customer_id,
         count_if(order_date IS NULL)::BIGINT AS null_order_date,
         count_if(order_amount IS NULL)::BIGINT AS null_order_amount,
         count_if(order_status IS NULL)::BIGINT AS null_order_status FROM legacy_orders) o"""


def _blank(c: str) -> str:
    return f"count_if({c} IS NOT NULL AND {S.trim(c)} = '')::BIGINT AS blank_{c}"


BLANK_PROFILE_SQL = f"""
SELECT * FROM
 (SELECT {', '.join(_blank(c) for c in ('first_name', 'last_name', 'email', 'phone', 'city', 'state'))}
  FROM legacy_customers) c,
 (SELECT {_blank('order_status')} FROM legacy_orders) o"""

DUPLICATE_CUSTOMER_GROUPS_SQL = """
SELECT lower(trim(first_name, ' ')) AS first_name_normalized,
       lower(trim(last_name, ' ')) AS last_name_normalized,
       lower(trim(email, ' ')) AS email_normalized,
       count(*)::BIGINT AS duplicate_count
FROM legacy_customers GROUP BY 1, 2, 3 HAVING count(*) > 1"""

INVALID_EMAILS_SQL = f"SELECT customer_id, email FROM legacy_customers WHERE NOT {S.email_valid('email')}"

PHONE_LABEL = """(CASE WHEN phone IS NULL THEN 'NULL'
  WHEN phone LIKE '(___) ___-____' THEN 'Format: (555) 123-4567'
  WHEN phone LIKE '___-___-____' THEN 'Format: 555-123-4567'
  WHEN phone LIKE '___.___.____' THEN 'Format: 555.123.4567'
  WHEN NOT regexp_matches(phone, '[^0-9]') THEN 'Format: Digits only'
  ELSE 'Format: Other/Unrecognized' END)"""

PHONE_FORMATS_SQL = f"""
SELECT customer_id, phone, length(rtrim(phone, ' '))::INTEGER AS phone_length,
       {PHONE_LABEL} AS phone_format FROM legacy_customers"""

PHONE_FORMAT_COUNTS_SQL = f"""
SELECT {PHONE_LABEL} AS phone_format, count(*)::BIGINT AS phone_count FROM legacy_customers GROUP BY 1"""

INVALID_AMOUNTS_SQL = f"""
SELECT order_id, order_amount FROM legacy_orders
WHERE order_amount IS NOT NULL AND {S.parse_amount_as_written('order_amount')} IS NULL"""

INVALID_ORDER_DATES_SQL = f"""
SELECT order_id, order_date FROM legacy_orders
WHERE order_date IS NOT NULL AND {S.parse_date('order_date')} IS NULL"""

INVALID_CREATED_DATES_SQL = f"""
SELECT customer_id, created_date FROM legacy_customers
WHERE created_date IS NOT NULL AND {S.parse_date('created_date')} IS NULL"""

SOURCE_ORPHANS = """
SELECT order_id, customer_id FROM legacy_orders o
WHERE o.customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM legacy_customers c WHERE c.customer_id = o.customer_id)"""

SOURCE_ORPHAN_ORDERS_SQL = SOURCE_ORPHANS

ORPHAN_ORDERS_BY_CUSTOMER_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS orphan_rows, count(DISTINCT order_id)::BIGINT AS distinct_orders
FROM ({SOURCE_ORPHANS}) GROUP BY customer_id"""

STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*)::BIGINT AS status_count FROM legacy_orders GROUP BY order_status"""

STATUS_MAPPING_SQL = f"""
SELECT order_status, {S.standardize_status('order_status')} AS cleansed_status, count(*)::BIGINT AS row_count
FROM legacy_orders GROUP BY order_status"""

DATE_TEXT_FORMATS_SQL = f"""
SELECT table_name, column_name, shape, parses, count(*)::BIGINT AS row_count FROM (
  SELECT 'legacy_orders' AS table_name, 'order_date' AS column_name,
         {S.date_shape('order_date')} AS shape, {S.parse_date('order_date')} IS NOT NULL AS parses
  FROM legacy_orders
  UNION ALL
  SELECT 'legacy_customers', 'created_date', {S.date_shape('created_date')},
         {S.parse_date('created_date')} IS NOT NULL FROM legacy_customers)
GROUP BY ALL"""


def _impact(table: str, col: str, clean: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS total_rows,
  count_if({col} IS NULL)::BIGINT AS null_in,
  count_if({col} IS NOT NULL AND c IS NOT NULL AND {col} = c)::BIGINT AS unchanged,
  count_if({col} IS NOT NULL AND c IS NOT NULL AND {col} <> c)::BIGINT AS changed,
  count_if({col} IS NOT NULL AND c IS NULL)::BIGINT AS nulled,
  count_if({col} IS NULL AND c IS NOT NULL)::BIGINT AS filled
FROM (SELECT {col}, {clean} AS c FROM {table})"""


CLEANSING_IMPACT_SQL = " UNION ALL ".join([
    _impact("legacy_customers", "first_name", S.clean_name("first_name")),
    _impact("legacy_customers", "last_name", S.clean_name("last_name")),
    _impact("legacy_customers", "email", S.clean_email("email")),
    _impact("legacy_customers", "phone", S.format_phone("phone")),
    _impact("legacy_customers", "city", S.clean_city("city")),
    _impact("legacy_customers", "state", S.clean_state("state")),
    _impact("legacy_customers", "created_date", S.date_text(S.parse_date("created_date"))),
    _impact("legacy_orders", "order_date", S.date_text(S.parse_date("order_date"))),
    _impact("legacy_orders", "order_amount", f"CAST({S.parse_amount('order_amount')} AS VARCHAR)"),
    _impact("legacy_orders", "order_status", S.standardize_status("order_status")),
])

TARGET_NULL_PROFILE_SQL = """
SELECT * FROM
 (SELECT count_if(email IS NULL)::BIGINT AS null_email, count_if(phone IS NULL)::BIGINT AS null_phone,
         count_if(city IS NULL)::BIGINT AS null_city, count_if(state IS NULL)::BIGINT AS null_state,
         count_if(created_date IS NULL)::BIGINT AS null_created_date FROM reporting_customers) c,
 (SELECT count_if(order_date IS NULL)::BIGINT AS null_order_date,
         count_if(order_amount IS NULL)::BIGINT AS null_order_amount,
         count_if(order_status IS NULL)::BIGINT AS null_order_status FROM reporting_orders) o"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
WITH cv AS (SELECT customer_id AS k, count(*) AS copies FROM legacy_customers GROUP BY {CUSTOMER_COLS}),
ov AS (SELECT order_id AS k, count(*) AS copies FROM legacy_orders GROUP BY {ORDER_COLS}),
per_key AS (
  SELECT 'legacy_customers' AS table_name, k AS key_value, sum(copies)::BIGINT AS row_count,
         count(*)::BIGINT AS versions FROM cv GROUP BY k
  UNION ALL
  SELECT 'legacy_orders', k, sum(copies)::BIGINT, count(*)::BIGINT FROM ov GROUP BY k)
SELECT table_name, key_value, row_count, versions,
       CASE WHEN key_value IS NULL THEN 'null key' WHEN versions = 1 THEN 'exact repeat'
            ELSE 'conflict' END AS kind
FROM per_key WHERE key_value IS NULL OR row_count > 1"""


def _violations(source: str, key: str, required, widths) -> str:
    parts = [f"SELECT {key}, '{c}' AS column_name, 'required' AS rule FROM {source} WHERE {c} IS NULL"
             for c in required]
    parts += [f"SELECT {key}, '{c}', 'too wide' FROM {source} WHERE length({c}) > {w}"
              for c, w in widths]
    return " UNION ALL ".join(parts)


COLUMN_VIOLATIONS_SQL = f"""
WITH c AS (SELECT {S.customer_select(strict_names=True)} FROM legacy_customers)
{_violations('c', 'customer_id', ('first_name', 'last_name'), WIDTHS)}"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT order_id, customer_id FROM legacy_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reporting_customers c WHERE c.customer_id = o.customer_id)"""

LEGACY_ASSESSMENT_SQL = f"""
SELECT
 (SELECT count(*) FROM legacy_customers) AS total_customers,
 (SELECT count(*) FROM legacy_orders) AS total_orders,
 (SELECT count(*) FROM ({DUPLICATE_CUSTOMER_GROUPS_SQL})) AS duplicate_customer_groups,
 (SELECT count(*) FROM ({INVALID_EMAILS_SQL})) AS invalid_emails,
 (SELECT count(*) FROM ({INVALID_AMOUNTS_SQL})) AS invalid_order_amounts,
 (SELECT count(*) FROM ({INVALID_ORDER_DATES_SQL})) AS invalid_order_dates,
 (SELECT count(*) FROM ({INVALID_CREATED_DATES_SQL})) AS invalid_created_dates,
 (SELECT count(*) FROM ({SOURCE_ORPHANS})) AS orphan_orders"""

ROW_COUNTS_SQL = """
SELECT (SELECT count(*) FROM legacy_customers) AS total_customers,
       (SELECT count(*) FROM legacy_orders) AS total_orders"""

# ------------------------------------------------------------------ validation

MISSING_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name FROM legacy_customers l
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reporting_customers r WHERE r.customer_id = l.customer_id)"""

MISSING_ORDERS_SQL = """
SELECT order_id, customer_id FROM legacy_orders l
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reporting_orders r WHERE r.order_id = l.order_id)
  AND EXISTS (SELECT 1 FROM reporting_customers c WHERE c.customer_id = l.customer_id)"""

TARGET_ORPHANS = """
SELECT order_id, customer_id FROM legacy_orders l
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM reporting_customers c WHERE c.customer_id = l.customer_id)"""

TARGET_ORPHAN_ORDERS_SQL = TARGET_ORPHANS


def _lost(src: str, tgt: str, key: str, col: str) -> str:
    return f"""
SELECT s.{key}, s.{col} AS source_{col}, t.{col} AS target_{col}
FROM {src} s JOIN {tgt} t ON s.{key} = t.{key}
WHERE s.{col} IS NOT NULL AND t.{col} IS NULL"""


LOST_ORDER_DATES_SQL = _lost("legacy_orders", "reporting_orders", "order_id", "order_date")
LOST_CREATED_DATES_SQL = _lost("legacy_customers", "reporting_customers", "customer_id", "created_date")
LOST_AMOUNTS_SQL = _lost("legacy_orders", "reporting_orders", "order_id", "order_amount")
LOST_EMAILS_SQL = _lost("legacy_customers", "reporting_customers", "customer_id", "email")
LOST_PHONES_SQL = _lost("legacy_customers", "reporting_customers", "customer_id", "phone")

VALIDATE_MIGRATION_SQL = """
WITH c AS (SELECT (SELECT count(*) FROM legacy_customers) AS source_customers,
                  (SELECT count(*) FROM reporting_customers) AS target_customers,
                  (SELECT count(*) FROM legacy_orders) AS source_orders,
                  (SELECT count(*) FROM reporting_orders) AS target_orders)
SELECT source_customers, target_customers, source_orders, target_orders,
       source_customers - target_customers AS rejected_customers,
       source_orders - target_orders AS rejected_orders,
       CASE WHEN source_customers - target_customers = 0 AND source_orders - target_orders = 1
            THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM c"""

RECONCILE_COUNTS_SQL = """
SELECT 'customers' AS table_name, (SELECT count(*) FROM legacy_customers) AS source_count,
       (SELECT count(*) FROM reporting_customers) AS target_count,
       (SELECT count(*) FROM legacy_customers) - (SELECT count(*) FROM reporting_customers) AS difference
UNION ALL
SELECT 'orders', (SELECT count(*) FROM legacy_orders), (SELECT count(*) FROM reporting_orders),
       (SELECT count(*) FROM legacy_orders) - (SELECT count(*) FROM reporting_orders)"""

CONFLICT_CUSTOMERS = f"""
SELECT customer_id FROM (SELECT DISTINCT {CUSTOMER_COLS} FROM legacy_customers)
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1"""
CONFLICT_ORDERS = f"""
SELECT order_id FROM (SELECT DISTINCT {ORDER_COLS} FROM legacy_orders)
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1"""

VALIDATION_VERDICT_SQL = f"""
WITH mc AS (SELECT count(*) AS n FROM ({MISSING_CUSTOMERS_SQL}) m
            WHERE m.customer_id NOT IN ({CONFLICT_CUSTOMERS})),
     mo AS (SELECT count(*) AS n FROM ({MISSING_ORDERS_SQL}) m
            WHERE m.order_id NOT IN ({CONFLICT_ORDERS})),
     oo AS (SELECT count(*) AS n FROM ({TARGET_ORPHANS}))
SELECT mc.n AS missing_customers, mo.n AS missing_orders, oo.n AS orphan_orders,
       CASE WHEN mc.n = 0 AND mo.n = 0 THEN 'PASS' ELSE 'FAIL' END AS validation_status
FROM mc, mo, oo"""

CUMULATIVE_LOAD_COUNTS_SQL = """
WITH c AS (SELECT count(*) AS s,
                  count_if(customer_id IN (SELECT customer_id FROM reporting_customers))::BIGINT AS m
           FROM legacy_customers),
     o AS (SELECT count(*) AS s,
                  count_if(order_id IN (SELECT order_id FROM reporting_orders))::BIGINT AS m
           FROM legacy_orders)
SELECT 'customers' AS table_name, s AS source_count,
       (SELECT count(*) FROM reporting_customers) AS target_count, m AS migrated_count,
       s - m AS rejected_count FROM c
UNION ALL
SELECT 'orders', s, (SELECT count(*) FROM reporting_orders), m, s - m FROM o"""


def _audit(table: str, key: str, required, widths) -> str:
    parts = [f"SELECT '{table}' AS table_name, {key} AS key_value, '{key}' AS column_name, "
             f"'duplicate key' AS rule FROM {table} GROUP BY {key} HAVING count(*) > 1"]
    parts += [f"SELECT '{table}', {key}, '{c}', 'required' FROM {table} WHERE {c} IS NULL"
              for c in required]
    parts += [f"SELECT '{table}', {key}, '{c}', 'too wide' FROM {table} WHERE length({c}) > {w}"
              for c, w in widths]
    return " UNION ALL ".join(parts)


TARGET_INTEGRITY_AUDIT_SQL = " UNION ALL ".join([
    _audit("reporting_customers", "customer_id",
           ("customer_id", "first_name", "last_name", "load_date"), WIDTHS),
    _audit("reporting_orders", "order_id", ("order_id", "customer_id", "load_date"),
           (("order_status", 20),)),
    """SELECT 'reporting_orders', order_id, 'customer_id', 'missing parent' FROM reporting_orders o
       WHERE customer_id IS NOT NULL
         AND NOT EXISTS (SELECT 1 FROM reporting_customers c WHERE c.customer_id = o.customer_id)""",
])


def _mismatch(col: str, src: str, exp: str, tgt: str, key: str) -> str:
    return (f"SELECT {key}, '{col}' AS column_name, {src} AS source_value, {exp} AS expected_value, "
            f"{tgt} AS target_value FROM j WHERE ({exp}) IS DISTINCT FROM ({tgt})")


CUSTOMER_VALUE_MISMATCHES_SQL = f"""
WITH u AS (SELECT customer_id FROM legacy_customers WHERE customer_id IS NOT NULL
           GROUP BY customer_id HAVING count(*) = 1),
s AS (SELECT l.* FROM legacy_customers l JOIN u USING (customer_id)),
e AS (SELECT s.*, {', '.join(f'{x} AS exp_{n}' for x, n in [
    (S.clean_name('first_name'), 'first_name'), (S.clean_name('last_name'), 'last_name'),
    (S.clean_email('email'), 'email'), (S.format_phone('phone'), 'phone'),
    (S.clean_city('city'), 'city'), (S.clean_state('state'), 'state'),
    (S.date_text(S.parse_date('created_date')), 'created_date')])} FROM s),
j AS (SELECT e.*, t.first_name AS tgt_first_name, t.last_name AS tgt_last_name, t.email AS tgt_email,
             t.phone AS tgt_phone, t.city AS tgt_city, t.state AS tgt_state,
             {S.date_text('t.created_date')} AS tgt_created_date
      FROM e JOIN reporting_customers t ON t.customer_id = e.customer_id)
{' UNION ALL '.join(_mismatch(c, c, f'exp_{c}', f'tgt_{c}', 'customer_id')
                    for c in ('first_name', 'last_name', 'email', 'phone', 'city', 'state', 'created_date'))}"""

ORDER_VALUE_MISMATCHES_SQL = f"""
WITH u AS (SELECT order_id FROM legacy_orders WHERE order_id IS NOT NULL
           GROUP BY order_id HAVING count(*) = 1),
s AS (SELECT l.* FROM legacy_orders l JOIN u USING (order_id)),
e AS (SELECT s.*, CAST(customer_id AS VARCHAR) AS exp_customer_id,
             {S.date_text(S.parse_date('order_date'))} AS exp_order_date,
             CAST({S.parse_amount('order_amount')} AS VARCHAR) AS exp_order_amount,
             {S.standardize_status('order_status')} AS exp_order_status FROM s),
j AS (SELECT e.*, CAST(t.customer_id AS VARCHAR) AS tgt_customer_id,
             {S.date_text('t.order_date')} AS tgt_order_date,
             CAST(t.order_amount AS VARCHAR) AS tgt_order_amount, t.order_status AS tgt_order_status
      FROM e JOIN reporting_orders t ON t.order_id = e.order_id)
{' UNION ALL '.join(_mismatch(c, f'CAST(j.{c} AS VARCHAR)', f'exp_{c}', f'tgt_{c}', 'order_id')
                    for c in ('customer_id', 'order_date', 'order_amount', 'order_status'))}"""

# ------------------------------------------------------------------- reporting

CUSTOMER_SUMMARY_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       c.email, c.phone, c.city, c.state,
       coalesce(o.n, 0)::BIGINT AS total_orders,
       CAST(coalesce(o.total, 0) AS DECIMAL(20,2)) AS total_order_amount,
       CASE WHEN o.k > 0 THEN {S.exact_average('o.total', 'o.k')}
            ELSE CAST(0 AS DECIMAL(16,6)) END AS average_order_amount
FROM reporting_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, count(order_amount) AS k, sum(order_amount) AS total
           FROM reporting_orders GROUP BY customer_id) o ON o.customer_id = c.customer_id"""

ORDER_SUMMARY_SQL = """
SELECT o.order_id, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       o.order_date, o.order_amount, o.order_status
FROM reporting_orders o JOIN reporting_customers c ON c.customer_id = o.customer_id"""

LEGACY_CUSTOMER_SPEND_SQL = f"""
WITH o AS (SELECT {S.order_select()} FROM (SELECT DISTINCT {ORDER_COLS} FROM legacy_orders)),
k AS (SELECT DISTINCT customer_id FROM legacy_customers),
t AS (SELECT customer_id, count(*) AS n, count(order_amount) AS m, sum(order_amount) AS total
      FROM o WHERE customer_id IN (SELECT customer_id FROM k) GROUP BY customer_id)
SELECT k.customer_id, coalesce(t.n, 0)::BIGINT AS total_orders,
       CAST(coalesce(t.total, 0) AS DECIMAL(20,2)) AS total_order_amount,
       CASE WHEN t.m > 0 THEN {S.exact_average('t.total', 't.m')}
            ELSE CAST(0 AS DECIMAL(16,6)) END AS average_order_amount
FROM k LEFT JOIN t ON t.customer_id = k.customer_id"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS customer_name, created_date
FROM reporting_customers c
WHERE NOT EXISTS (SELECT 1 FROM reporting_orders o WHERE o.customer_id = c.customer_id)"""

DUPLICATE_GROUPS_WITH_SPEND_SQL = """
WITH p AS (SELECT DISTINCT lower(trim(first_name, ' ')) AS f, lower(trim(last_name, ' ')) AS l,
                  lower(trim(email, ' ')) AS e, customer_id FROM legacy_customers),
t AS (SELECT customer_id, count(*) AS n, sum(order_amount) AS total FROM reporting_orders GROUP BY customer_id)
SELECT f AS first_name_normalized, l AS last_name_normalized, e AS email_normalized,
       list_sort(list(p.customer_id)) AS customer_ids,
       count_if(p.customer_id IN (SELECT customer_id FROM reporting_customers))::BIGINT AS loaded_customers,
       coalesce(sum(t.n), 0)::BIGINT AS total_orders,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(20,2)) AS total_order_amount
FROM p LEFT JOIN t ON t.customer_id = p.customer_id
GROUP BY f, l, e HAVING count(*) >= 2"""

MONTHLY_ORDER_TOTALS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, order_status,
       count(*)::BIGINT AS orders, CAST(coalesce(sum(order_amount), 0) AS DECIMAL(20,2)) AS total_amount,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM reporting_orders GROUP BY 1, 2"""

STATE_ORDER_TOTALS_SQL = """
SELECT c.state, count(*)::BIGINT AS customers, coalesce(sum(t.n), 0)::BIGINT AS orders,
       CAST(coalesce(sum(t.total), 0) AS DECIMAL(20,2)) AS total_amount
FROM reporting_customers c
LEFT JOIN (SELECT customer_id, count(*) AS n, sum(order_amount) AS total FROM reporting_orders
           GROUP BY customer_id) t ON t.customer_id = c.customer_id
GROUP BY c.state"""

PUBLISH_REPORTING_VIEWS_SQL = f"""
SELECT 'vw_customer_summary' AS view_name, count(*) AS row_count FROM reporting_customers
UNION ALL
SELECT 'vw_order_summary', count(*) FROM ({ORDER_SUMMARY_SQL})"""

# -------------------------------------------------------------------- loading

CUSTOMER_CANDIDATES = f"""
SELECT {CUSTOMER_COLS}, count(*) AS copies FROM legacy_customers l
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reporting_customers r WHERE r.customer_id = l.customer_id)
GROUP BY ALL"""

CUSTOMER_CLASSIFIED = f"""
SELECT cand.*, CASE
  WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate key'
  WHEN {' OR '.join(f'coalesce(length(clean_{c}) > {w}, false)' for c, w in WIDTHS)} THEN 'too wide'
  END AS reason
FROM (SELECT c.*, {', '.join(f'{x} AS clean_{n}' for x, n in [
    (S.clean_name('first_name'), 'first_name'), (S.clean_name('last_name'), 'last_name'),
    (S.clean_email('email'), 'email'), (S.format_phone('phone'), 'phone'),
    (S.clean_city('city'), 'city'), (S.clean_state('state'), 'state')])}
      FROM ({CUSTOMER_CANDIDATES}) c) cand"""

ORDER_CANDIDATES = f"""
SELECT {ORDER_COLS}, count(*) AS copies FROM legacy_orders l
WHERE order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM reporting_orders r WHERE r.order_id = l.order_id)
GROUP BY ALL"""

ORDER_CLASSIFIED = f"""
SELECT c.*, CASE
  WHEN c.customer_id IS NULL OR c.customer_id NOT IN (SELECT customer_id FROM reporting_customers)
    THEN 'orphan'
  WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate key' END AS reason
FROM ({ORDER_CANDIDATES}) c"""

MIGRATE_CUSTOMERS_QUARANTINE_SQL = f"""
WITH k AS ({CUSTOMER_CLASSIFIED}),
n AS (SELECT count_if(reason IS NULL)::BIGINT AS migrated, count_if(reason IS NOT NULL)::BIGINT AS quarantined FROM k),
s AS (SELECT count(*) AS src FROM legacy_customers)
SELECT s.src AS source_count, (SELECT count(*) FROM reporting_customers) + n.migrated AS target_count,
       n.migrated AS migrated_count, n.quarantined AS quarantined_count,
       s.src - n.migrated AS rejected_count FROM n, s"""

MIGRATE_ORDERS_QUARANTINE_SQL = f"""
WITH k AS ({ORDER_CLASSIFIED}),
n AS (SELECT count_if(reason IS NULL)::BIGINT AS migrated, count_if(reason = 'orphan')::BIGINT AS orphans,
             count_if(reason = 'duplicate key')::BIGINT AS dups FROM k),
s AS (SELECT count(*) AS src FROM legacy_orders)
SELECT s.src AS source_count, (SELECT count(*) FROM reporting_orders) + n.migrated AS target_count,
       n.migrated AS migrated_count, n.orphans AS orphan_count, n.dups AS duplicate_key_count,
       s.src - n.migrated AS rejected_count FROM n, s"""


def _rejected(source: str, target: str, key: str, cols: str, classified: str) -> str:
    return f"""
SELECT {cols}, 'null key' AS reason FROM {source} WHERE {key} IS NULL
UNION ALL
SELECT {cols}, 'already loaded' FROM {source} l
WHERE EXISTS (SELECT 1 FROM {target} r WHERE r.{key} = l.{key})
UNION ALL
SELECT {cols}, reason FROM (SELECT *, unnest(range(copies)) AS i FROM ({classified})
                           WHERE reason IS NOT NULL)
UNION ALL
SELECT {cols}, 'repeated row' FROM (SELECT *, unnest(range(copies - 1)) AS i FROM ({classified})
                                    WHERE reason IS NULL)"""


REJECTED_CUSTOMER_ROWS_SQL = _rejected("legacy_customers", "reporting_customers", "customer_id",
                                       CUSTOMER_COLS, CUSTOMER_CLASSIFIED)
REJECTED_ORDER_ROWS_SQL = _rejected("legacy_orders", "reporting_orders", "order_id", ORDER_COLS,
                                    ORDER_CLASSIFIED)

SOURCE_ROW_OUTCOMES_SQL = f"""
SELECT 'legacy_customers' AS table_name, reason AS outcome, count(*)::BIGINT AS row_count
FROM ({REJECTED_CUSTOMER_ROWS_SQL}) GROUP BY reason
UNION ALL
SELECT 'legacy_customers', 'appended', count(*) FROM ({CUSTOMER_CLASSIFIED}) WHERE reason IS NULL
HAVING count(*) > 0
UNION ALL
SELECT 'legacy_orders', reason, count(*)::BIGINT FROM ({REJECTED_ORDER_ROWS_SQL}) GROUP BY reason
UNION ALL
SELECT 'legacy_orders', 'appended', count(*) FROM ({ORDER_CLASSIFIED}) WHERE reason IS NULL
HAVING count(*) > 0"""

RESUME_INTERRUPTED_MIGRATION_SQL = f"""
WITH kc AS ({CUSTOMER_CLASSIFIED}),
appended_c AS (SELECT customer_id FROM kc WHERE reason IS NULL),
all_c AS (SELECT customer_id FROM reporting_customers UNION ALL SELECT customer_id FROM appended_c),
ko AS (SELECT c.*, CASE
  WHEN c.customer_id IS NULL OR c.customer_id NOT IN (SELECT customer_id FROM all_c) THEN 'orphan'
  WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate key' END AS reason
  FROM ({ORDER_CANDIDATES}) c)
SELECT 'reporting_customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_keys,
       (SELECT count(*) FROM kc WHERE reason IS NOT NULL) AS quarantined_rows FROM all_c
UNION ALL
SELECT 'reporting_orders', count(*), count(DISTINCT order_id),
       (SELECT count(*) FROM ko WHERE reason IS NOT NULL)
FROM (SELECT order_id FROM reporting_orders UNION ALL SELECT order_id FROM ko WHERE reason IS NULL)"""

ORACLE_SQL = {
    "cleanse_customers": CLEANSE_CUSTOMERS_SQL,
    "cleanse_orders": CLEANSE_ORDERS_SQL,
    "sql_cleanser_functions": SQL_CLEANSER_FUNCTIONS_SQL,
    "null_profile": NULL_PROFILE_SQL,
    "blank_profile": BLANK_PROFILE_SQL,
    "duplicate_customer_groups": DUPLICATE_CUSTOMER_GROUPS_SQL,
    "invalid_emails": INVALID_EMAILS_SQL,
    "phone_formats": PHONE_FORMATS_SQL,
    "phone_format_counts": PHONE_FORMAT_COUNTS_SQL,
    "invalid_amounts": INVALID_AMOUNTS_SQL,
    "invalid_order_dates": INVALID_ORDER_DATES_SQL,
    "invalid_created_dates": INVALID_CREATED_DATES_SQL,
    "source_orphan_orders": SOURCE_ORPHAN_ORDERS_SQL,
    "orphan_orders_by_customer": ORPHAN_ORDERS_BY_CUSTOMER_SQL,
    "status_distribution": STATUS_DISTRIBUTION_SQL,
    "status_mapping": STATUS_MAPPING_SQL,
    "date_text_formats": DATE_TEXT_FORMATS_SQL,
    "cleansing_impact": CLEANSING_IMPACT_SQL,
    "target_null_profile": TARGET_NULL_PROFILE_SQL,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS_SQL,
    "column_violations": COLUMN_VIOLATIONS_SQL,
    "foreign_key_violations": FOREIGN_KEY_VIOLATIONS_SQL,
    "legacy_assessment": LEGACY_ASSESSMENT_SQL,
    "row_counts": ROW_COUNTS_SQL,
    "missing_customers": MISSING_CUSTOMERS_SQL,
    "missing_orders": MISSING_ORDERS_SQL,
    "target_orphan_orders": TARGET_ORPHAN_ORDERS_SQL,
    "lost_order_dates": LOST_ORDER_DATES_SQL,
    "lost_created_dates": LOST_CREATED_DATES_SQL,
    "lost_amounts": LOST_AMOUNTS_SQL,
    "lost_emails": LOST_EMAILS_SQL,
    "lost_phones": LOST_PHONES_SQL,
    "validate_migration": VALIDATE_MIGRATION_SQL,
    "reconcile_counts": RECONCILE_COUNTS_SQL,
    "validation_verdict": VALIDATION_VERDICT_SQL,
    "cumulative_load_counts": CUMULATIVE_LOAD_COUNTS_SQL,
    "target_integrity_audit": TARGET_INTEGRITY_AUDIT_SQL,
    "customer_value_mismatches": CUSTOMER_VALUE_MISMATCHES_SQL,
    "order_value_mismatches": ORDER_VALUE_MISMATCHES_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
    "order_summary": ORDER_SUMMARY_SQL,
    "legacy_customer_spend": LEGACY_CUSTOMER_SPEND_SQL,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS_SQL,
    "duplicate_groups_with_spend": DUPLICATE_GROUPS_WITH_SPEND_SQL,
    "monthly_order_totals": MONTHLY_ORDER_TOTALS_SQL,
    "state_order_totals": STATE_ORDER_TOTALS_SQL,
    "publish_reporting_views": PUBLISH_REPORTING_VIEWS_SQL,
    "migrate_customers_quarantine": MIGRATE_CUSTOMERS_QUARANTINE_SQL,
    "migrate_orders_quarantine": MIGRATE_ORDERS_QUARANTINE_SQL,
    "rejected_customer_rows": REJECTED_CUSTOMER_ROWS_SQL,
    "rejected_order_rows": REJECTED_ORDER_ROWS_SQL,
    "source_row_outcomes": SOURCE_ROW_OUTCOMES_SQL,
    "resume_interrupted_migration": RESUME_INTERRUPTED_MIGRATION_SQL,
}

# ----------------------------------------------------------------------- feeds

FEED_ORDER_CORRECTIONS_SQL = f"""
WITH f AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL),
v AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT {ORDER_COLS} FROM f) GROUP BY order_id),
t AS (SELECT order_id, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM f GROUP BY order_id)
SELECT v.order_id, v.versions::BIGINT AS versions,
       timezone('UTC', t.first_ingested_at) AS first_ingested_at,
       timezone('UTC', t.last_ingested_at) AS last_ingested_at,
       v.order_id IN (SELECT order_id FROM reporting_orders) AS already_loaded
FROM v JOIN t USING (order_id) WHERE v.versions >= 2"""

FEED_REDELIVERY_DEDUP_SQL = f"""
WITH w AS (SELECT *, min(ingested_at) OVER (PARTITION BY {ORDER_COLS}) AS first_at FROM order_feed)
SELECT {ORDER_COLS}, timezone('UTC', min(ingested_at)) AS first_ingested_at,
       min(CASE WHEN ingested_at = first_at THEN batch_file END) AS first_batch_file,
       count(*)::BIGINT AS deliveries
FROM w GROUP BY {ORDER_COLS}"""

FEED_QUALITY_BY_HOUR_SQL = f"""
SELECT timezone('UTC', date_trunc('hour', ingested_at)) AS window_start, count(*)::BIGINT AS total_rows,
       count_if(order_id IS NULL)::BIGINT AS null_order_ids,
       count_if(customer_id IS NULL)::BIGINT AS null_customer_ids,
       count_if({S.parse_date('order_date')} IS NULL)::BIGINT AS bad_dates,
       count_if({S.parse_amount('order_amount')} IS NULL)::BIGINT AS bad_amounts,
       count_if({S.standardize_status('order_status')} IS NULL)::BIGINT AS bad_statuses,
       count_if(coalesce({S.parse_date('order_date')} + 7 < CAST(ingested_at AS DATE), false))::BIGINT AS late_rows
FROM order_feed GROUP BY 1"""

LATE_ORDER_ARRIVALS_SQL = f"""
SELECT DISTINCT order_id, d AS order_date, timezone('UTC', ingested_at) AS ingested_at,
       CAST(CAST(ingested_at AS DATE) - d AS INTEGER) AS days_late
FROM (SELECT order_id, ingested_at, {S.parse_date('order_date')} AS d FROM order_feed)
WHERE order_id IS NOT NULL AND d IS NOT NULL AND CAST(ingested_at AS DATE) - d > 7"""

ORDER_FEED_FIRST_VERSIONS = f"""
SELECT f.* FROM order_feed f
JOIN (SELECT order_id, min(ingested_at) AS t FROM order_feed WHERE order_id IS NOT NULL
      GROUP BY order_id) m ON f.order_id = m.order_id AND f.ingested_at = m.t"""

RUNNING_CUSTOMER_TOTALS_SQL = f"""
WITH fv AS ({ORDER_FEED_FIRST_VERSIONS}),
v AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT {ORDER_COLS} FROM fv) GROUP BY order_id),
counted AS (SELECT DISTINCT fv.order_id, fv.customer_id, {S.parse_amount('fv.order_amount')} AS amount,
                   fv.ingested_at
            FROM fv JOIN v USING (order_id) WHERE v.versions = 1)
SELECT customer_id, count(*)::BIGINT AS orders,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_amount,
       timezone('UTC', max(ingested_at)) AS last_order_at
FROM counted WHERE customer_id IS NOT NULL GROUP BY customer_id"""

ORDERS_WAITING_FOR_CUSTOMER_SQL = f"""
WITH oa AS (SELECT DISTINCT order_id, customer_id, ingested_at AS order_arrived_at
            FROM ({ORDER_FEED_FIRST_VERSIONS}) WHERE customer_id IS NOT NULL)
SELECT oa.order_id, oa.customer_id, timezone('UTC', oa.order_arrived_at) AS order_arrived_at,
       timezone('UTC', (SELECT min(c.ingested_at) FROM customer_feed c
        WHERE c.customer_id = oa.customer_id AND c.ingested_at > oa.order_arrived_at)) AS customer_arrived_at,
       (epoch_us((SELECT min(c.ingested_at) FROM customer_feed c
                  WHERE c.customer_id = oa.customer_id AND c.ingested_at > oa.order_arrived_at))
        - epoch_us(oa.order_arrived_at)) // 3600000000 AS waited_hours
FROM oa
WHERE oa.customer_id NOT IN (SELECT customer_id FROM reporting_customers)
  AND NOT EXISTS (SELECT 1 FROM customer_feed c
                  WHERE c.customer_id = oa.customer_id AND c.ingested_at <= oa.order_arrived_at)"""

CUSTOMER_FEED_INSERTS = f"""
WITH f AS (SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
           AND customer_id NOT IN (SELECT customer_id FROM reporting_customers)),
fv AS (SELECT f.* FROM f JOIN (SELECT customer_id, min(ingested_at) AS t FROM f GROUP BY customer_id) m
       ON f.customer_id = m.customer_id AND f.ingested_at = m.t),
v AS (SELECT customer_id, count(*) AS versions FROM (SELECT DISTINCT {CUSTOMER_COLS} FROM fv)
      GROUP BY customer_id),
ok AS (SELECT {S.customer_select()}, batch_file FROM fv JOIN v USING (customer_id) WHERE v.versions = 1)
SELECT {CUSTOMER_COLS}, min(batch_file) AS batch_file FROM ok
WHERE NOT ({' OR '.join(f'coalesce(length({c}) > {w}, false)' for c, w in WIDTHS)})
GROUP BY ALL"""

INCREMENTAL_CUSTOMER_MIGRATION_SQL = CUSTOMER_FEED_INSERTS

INCREMENTAL_ORDER_MIGRATION_SQL = f"""
WITH known AS (SELECT customer_id FROM reporting_customers
               UNION SELECT customer_id FROM ({CUSTOMER_FEED_INSERTS})),
f AS (SELECT * FROM order_feed WHERE order_id IS NOT NULL
      AND order_id NOT IN (SELECT order_id FROM reporting_orders)),
fv AS (SELECT f.* FROM f JOIN (SELECT order_id, min(ingested_at) AS t FROM f GROUP BY order_id) m
       ON f.order_id = m.order_id AND f.ingested_at = m.t),
v AS (SELECT order_id, count(*) AS versions FROM (SELECT DISTINCT {ORDER_COLS} FROM fv) GROUP BY order_id)
SELECT {S.order_select()}, min(batch_file) AS batch_file
FROM fv JOIN v USING (order_id)
WHERE v.versions = 1 AND customer_id IN (SELECT customer_id FROM known)
GROUP BY ALL"""

ORACLE_SQL.update({
    "feed_order_corrections": FEED_ORDER_CORRECTIONS_SQL,
    "feed_redelivery_dedup": FEED_REDELIVERY_DEDUP_SQL,
    "feed_quality_by_hour": FEED_QUALITY_BY_HOUR_SQL,
    "late_order_arrivals": LATE_ORDER_ARRIVALS_SQL,
    "running_customer_totals": RUNNING_CUSTOMER_TOTALS_SQL,
    "orders_waiting_for_customer": ORDERS_WAITING_FOR_CUSTOMER_SQL,
    "incremental_customer_migration": INCREMENTAL_CUSTOMER_MIGRATION_SQL,
    "incremental_order_migration": INCREMENTAL_ORDER_MIGRATION_SQL,
})


# ---------------------------------------------------------- all-or-nothing loads

def _new_customer_checks(strict: bool) -> str:
    cleansed = S.customer_select(strict_names=strict)
    wide = " OR ".join(f"coalesce(length({c}) > {w}, false)" for c, w in WIDTHS)
    return f"""
WITH new AS (SELECT * FROM legacy_customers l WHERE customer_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM reporting_customers r WHERE r.customer_id = l.customer_id)),
c AS (SELECT {cleansed} FROM new),
chk AS (SELECT count(*) AS n,
               count_if(first_name IS NULL OR last_name IS NULL) AS null_names,
               count_if({wide}) AS wide,
               (SELECT count(*) FROM (SELECT customer_id FROM new GROUP BY customer_id
                                      HAVING count(*) > 1)) AS dups
        FROM c),
e AS (SELECT *, CASE
        {"WHEN null_names > 0 THEN 'required: a new row has a NULL first_name or last_name'" if strict else ""}
        WHEN dups > 0 THEN 'duplicate key: two or more new rows share a customer_id'
        WHEN wide > 0 THEN 'too wide: a new row has a value longer than its column width'
      END AS error FROM chk)"""


MIGRATE_CUSTOMERS_SQL = _new_customer_checks(False) + """
SELECT CAST(CASE WHEN error IS NULL THEN 0 ELSE 1 END AS INTEGER) AS status, error,
       (SELECT count(*) FROM legacy_customers) AS source_count,
       (SELECT count(*) FROM reporting_customers) + CASE WHEN error IS NULL THEN n ELSE 0 END
         AS target_count,
       CASE WHEN error IS NULL THEN n ELSE 0 END AS migrated_count,
       (SELECT count(*) FROM legacy_customers) - CASE WHEN error IS NULL THEN n ELSE 0 END
         AS rejected_count
FROM e"""

MIGRATE_CUSTOMERS_STRICT_SQL = _new_customer_checks(True) + """,
m AS (SELECT count_if(customer_id IN (SELECT customer_id FROM reporting_customers)) AS before,
             count_if(customer_id IS NOT NULL) AS keyed FROM legacy_customers)
SELECT CAST(CASE WHEN error IS NULL THEN 0 ELSE 1 END AS INTEGER) AS status, error,
       (SELECT count(*) FROM legacy_customers) AS source_count,
       (SELECT count(*) FROM reporting_customers) + CASE WHEN error IS NULL THEN n ELSE 0 END
         AS target_count,
       CASE WHEN error IS NULL THEN keyed ELSE before END AS migrated_count,
       (SELECT count(*) FROM legacy_customers) - CASE WHEN error IS NULL THEN keyed ELSE before END
         AS rejected_count
FROM e, m"""

MIGRATE_ORDERS_SQL = """
WITH new AS (SELECT * FROM legacy_orders l WHERE order_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM reporting_orders r WHERE r.order_id = l.order_id)
             AND customer_id IN (SELECT customer_id FROM reporting_customers)),
chk AS (SELECT count(*) AS n,
               (SELECT count(*) FROM (SELECT order_id FROM new GROUP BY order_id HAVING count(*) > 1))
                 AS dups FROM new),
e AS (SELECT *, CASE WHEN dups > 0 THEN 'duplicate key: two or more new rows share an order_id' END
        AS error FROM chk),
m AS (SELECT count_if(order_id IN (SELECT order_id FROM reporting_orders)) AS before,
             count_if(order_id IN (SELECT order_id FROM reporting_orders)
                      OR order_id IN (SELECT order_id FROM new)) AS after FROM legacy_orders)
SELECT CAST(CASE WHEN error IS NULL THEN 0 ELSE 1 END AS INTEGER) AS status, error,
       (SELECT count(*) FROM legacy_orders) AS source_count,
       (SELECT count(*) FROM reporting_orders) + CASE WHEN error IS NULL THEN n ELSE 0 END AS target_count,
       CASE WHEN error IS NULL THEN after ELSE before END AS migrated_count,
       (SELECT count(*) FROM legacy_orders) - CASE WHEN error IS NULL THEN after ELSE before END
         AS rejected_count
FROM e, m"""

ORACLE_SQL.update({
    "migrate_customers": MIGRATE_CUSTOMERS_SQL,
    "migrate_customers_strict": MIGRATE_CUSTOMERS_STRICT_SQL,
    "migrate_orders": MIGRATE_ORDERS_SQL,
})


# ------------------------------------------------------- upkeep of the whole store

REBUILD_REPORTING_STORE_SQL = f"""
WITH no_customers AS (SELECT NULL::BIGINT AS customer_id WHERE false),
no_orders AS (SELECT NULL::BIGINT AS order_id WHERE false),
loaded_customers AS ({CUSTOMER_CLASSIFIED.replace('reporting_customers', 'no_customers')}),
good AS (SELECT * FROM loaded_customers WHERE reason IS NULL),
orders AS (SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
           FROM ({ORDER_CANDIDATES.replace('reporting_orders', 'no_orders')})),
cleansed AS (SELECT {S.order_select()} FROM orders WHERE versions = 1)
SELECT order_id, customer_id, clean_first_name || ' ' || clean_last_name AS customer_name,
       cleansed.order_date, cleansed.order_amount, cleansed.order_status
FROM cleansed JOIN good USING (customer_id)"""

#: Customers and orders of a target that took the legacy extracts and both feeds, in
#: the order of the cutover's runs.
FINAL_TARGET = f"""
target_1 AS (SELECT customer_id, 'earlier' AS loaded_by FROM reporting_customers
             UNION ALL SELECT customer_id, 'legacy' FROM ({CUSTOMER_CLASSIFIED}) WHERE reason IS NULL),
target_customers AS (SELECT * FROM target_1 UNION ALL SELECT customer_id, 'feed'
                     FROM ({CUSTOMER_FEED_INSERTS.replace('reporting_customers', 'target_1')})),
legacy_new AS ({ORDER_CLASSIFIED.replace('reporting_customers', 'target_customers')}),
orders_1 AS (SELECT {ORDER_COLS}, 'earlier' AS loaded_by FROM reporting_orders
             UNION ALL SELECT {S.order_select()}, 'legacy' FROM legacy_new WHERE reason IS NULL),
target_orders AS (SELECT * FROM orders_1 UNION ALL SELECT {ORDER_COLS}, 'feed' FROM ({
    INCREMENTAL_ORDER_MIGRATION_SQL.replace('reporting_customers', 'target_customers')
                                   .replace('reporting_orders', 'orders_1')}))"""

LEGACY_CUTOVER_SQL = f"""
WITH {FINAL_TARGET},
totals AS (SELECT customer_id, count(*) AS n, sum(order_amount) AS amount FROM target_orders GROUP BY customer_id)
SELECT customer_id, loaded_by, coalesce(n, 0)::BIGINT AS total_orders,
       coalesce(amount, 0)::DECIMAL(20,2) AS total_order_amount
FROM target_customers LEFT JOIN totals USING (customer_id)"""

APPLY_ORDER_CORRECTIONS_SQL = f"""
WITH known AS (SELECT customer_id FROM reporting_customers UNION SELECT customer_id FROM ({CUSTOMER_FEED_INSERTS})),
stored AS (SELECT {ORDER_COLS} FROM reporting_orders
           UNION ALL SELECT {ORDER_COLS} FROM ({INCREMENTAL_ORDER_MIGRATION_SQL})),
contents AS (SELECT {ORDER_COLS}, min(ingested_at) AS came FROM order_feed WHERE order_id IS NOT NULL GROUP BY ALL),
last AS (SELECT * FROM contents QUALIFY came = max(came) OVER (PARTITION BY order_id)),
one AS (SELECT * FROM last QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
fresh AS (SELECT {S.order_select()}, came FROM one WHERE customer_id IN (SELECT customer_id FROM known))
SELECT f.order_id, f.customer_id, f.order_date, f.order_amount, f.order_status,
       s.order_status AS previous_status, timezone('UTC', f.came) AS corrected_at
FROM fresh f JOIN stored s USING (order_id)
WHERE (f.customer_id, f.order_date, f.order_amount, f.order_status)
      IS DISTINCT FROM (s.customer_id, s.order_date, s.order_amount, s.order_status)"""


def _restored(target: str, key: str, source: str, columns: dict[str, str], widths: dict[str, int]) -> str:
    """Every NULL of ``target`` for which the rows of ``source`` agree on a value."""
    return " UNION ALL ".join(f"""
SELECT '{target}' AS table_name, t.{key} AS key_value, '{c}' AS column_name, max(v)::VARCHAR AS restored_value
FROM {target} t JOIN (SELECT {key}, {expr} AS v FROM {source}) s USING ({key})
WHERE t.{c} IS NULL GROUP BY t.{key}
HAVING count(DISTINCT v) = 1 AND length(max(v)::VARCHAR) <= {widths.get(c, 99)}""" for c, expr in columns.items())


RESTORE_LOST_VALUES_SQL = _restored("reporting_customers", "customer_id", "legacy_customers", {
    "email": S.clean_email("email"), "phone": S.format_phone("phone"), "city": S.clean_city("city"),
    "state": S.clean_state("state"), "created_date": S.parse_date("created_date")}, dict(WIDTHS)) + " UNION ALL " + _restored(
    "reporting_orders", "order_id", "legacy_orders", {
        "order_date": S.parse_date("order_date"), "order_amount": S.parse_amount("order_amount"),
        "order_status": S.standardize_status("order_status")}, {})

VALUES = "first_name, last_name, email, phone, city, state, created_date"

CUSTOMER_HISTORY_SQL = f"""
WITH contents AS (SELECT {CUSTOMER_COLS}, min(ingested_at) AS came FROM customer_feed
                  WHERE customer_id IS NOT NULL GROUP BY ALL),
alone AS (SELECT * FROM contents QUALIFY count(*) OVER (PARTITION BY customer_id, came) = 1),
clean AS (SELECT {S.customer_select()}, came FROM alone),
steps AS (SELECT customer_id, {VALUES}, NULL::TIMESTAMPTZ AS came FROM reporting_customers
          UNION ALL SELECT customer_id, {VALUES}, came FROM clean
          WHERE NOT ({' OR '.join(f'coalesce(length({c}) > {w}, false)' for c, w in WIDTHS)})),
numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY came NULLS FIRST) AS i FROM steps),
versions AS (SELECT b.* FROM numbered b LEFT JOIN numbered a ON a.customer_id = b.customer_id AND a.i = b.i - 1
             WHERE a.i IS NULL OR {' OR '.join(f'a.{c} IS DISTINCT FROM b.{c}' for c in VALUES.split(', '))})
SELECT customer_id, row_number() OVER w AS version, {VALUES}, timezone('UTC', came) AS valid_from,
       timezone('UTC', lead(came) OVER w) AS valid_to
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY came NULLS FIRST)"""

FEED_BACKLOG_BY_CUSTOMER_SQL = f"""
WITH known AS (SELECT customer_id FROM reporting_customers UNION SELECT customer_id FROM ({CUSTOMER_FEED_INSERTS})),
fresh AS (SELECT * FROM ({ORDER_FEED_FIRST_VERSIONS}) v WHERE order_id NOT IN (SELECT order_id FROM reporting_orders)),
single AS (SELECT order_id, any_value(customer_id) AS customer_id, min(ingested_at) AS came FROM fresh
           GROUP BY order_id HAVING count(DISTINCT ({ORDER_COLS})) = 1),
waiting AS (SELECT * FROM single s WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.customer_id = s.customer_id))
SELECT customer_id, count(*) AS pending_orders, timezone('UTC', min(came)) AS oldest_arrived_at,
       (epoch_us((SELECT max(ingested_at) FROM order_feed)) - epoch_us(min(came))) // 3600000000 AS waited_hours,
       coalesce(customer_id IN (SELECT customer_id FROM customer_feed WHERE customer_id IS NOT NULL), false) AS customer_refused
FROM waiting GROUP BY customer_id"""

LOAD_INTO_LAYOUT_SQL = f"""
WITH {FINAL_TARGET}
SELECT order_status, count_if(loaded_by = 'earlier')::BIGINT AS earlier_orders,
       count_if(loaded_by = 'legacy')::BIGINT AS legacy_loaded, count_if(loaded_by = 'feed')::BIGINT AS feed_loaded,
       count(DISTINCT customer_id) AS customers
FROM target_orders GROUP BY order_status"""

def _doubtful_sql(table: str, key: str, column: str, clean: str, doubt: str) -> str:
    return (f"SELECT DISTINCT '{table}' AS table_name, {key} AS key_value, '{column}' AS column_name, "
            f"{column} AS source_value, CAST({clean} AS VARCHAR) AS cleansed_value "
            f"FROM {table} WHERE {clean} IS NOT NULL AND {doubt}")


def _day_first_sql(c: str) -> str:
    t = S.trim(c)
    return (f"regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"AND CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) <> {S.parse_date(c)}")


DOUBTFUL_CONVERSIONS_SQL = " UNION ALL ".join([
    _doubtful_sql("legacy_customers", "customer_id", "state", S.clean_state("state"), f"length({S.trim('state')}) > 2"),
    _doubtful_sql("legacy_customers", "customer_id", "created_date", S.parse_date("created_date"), _day_first_sql("created_date")),
    _doubtful_sql("legacy_orders", "order_id", "order_date", S.parse_date("order_date"), _day_first_sql("order_date")),
    _doubtful_sql("legacy_orders", "order_id", "order_amount", S.parse_amount("order_amount"),
                  "(instr(split_part(reverse(order_amount), ',', 1), '.') = 0 AND instr(order_amount, ',') > 0 "
                  "AND instr(order_amount, '.') > 0 OR len(list_filter(string_split(order_amount, ',')[2:], "
                  "lambda p: NOT regexp_matches(p, '^[0-9]{3}([^0-9]|$)'))) > 0)"),
])

VALIDATE_FEED_LOADS_SQL = f"""
WITH known AS (SELECT customer_id FROM reporting_customers UNION SELECT customer_id FROM ({CUSTOMER_FEED_INSERTS})),
stored AS (SELECT order_id FROM reporting_orders UNION SELECT order_id FROM ({INCREMENTAL_ORDER_MIGRATION_SQL})),
torn AS (SELECT order_id FROM ({ORDER_FEED_FIRST_VERSIONS}) GROUP BY order_id HAVING count(DISTINCT ({ORDER_COLS})) > 1),
states AS (
  SELECT 'customer_feed' AS table_name, batch_file, CASE WHEN customer_id IS NULL THEN 'null'
         WHEN customer_id IN (SELECT customer_id FROM known) THEN 'loaded' ELSE 'refused' END AS state FROM customer_feed
  UNION ALL
  SELECT 'order_feed', batch_file, CASE WHEN order_id IS NULL THEN 'null'
         WHEN order_id IN (SELECT order_id FROM stored) THEN 'loaded'
         WHEN order_id IN (SELECT order_id FROM torn) THEN 'refused' ELSE 'waiting' END FROM order_feed)
SELECT table_name, batch_file, count(*) AS total_rows, count_if(state = 'null')::BIGINT AS null_key_rows,
       count_if(state = 'loaded')::BIGINT AS loaded_rows, count_if(state = 'refused')::BIGINT AS refused_rows,
       count_if(state = 'waiting')::BIGINT AS waiting_rows, 0::BIGINT AS missing_rows, 'PASS' AS validation_status
FROM states GROUP BY table_name, batch_file"""

ORACLE_SQL.update({
    "load_into_layout": LOAD_INTO_LAYOUT_SQL,
    "validate_feed_loads": VALIDATE_FEED_LOADS_SQL,
    "doubtful_conversions": DOUBTFUL_CONVERSIONS_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "feed_backlog_by_customer": FEED_BACKLOG_BY_CUSTOMER_SQL,
    "apply_order_corrections": APPLY_ORDER_CORRECTIONS_SQL,
    "restore_lost_values": RESTORE_LOST_VALUES_SQL,
    "legacy_cutover": LEGACY_CUTOVER_SQL,
    "rebuild_reporting_store": REBUILD_REPORTING_STORE_SQL,
})
