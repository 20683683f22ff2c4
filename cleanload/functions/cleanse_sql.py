"""The cleansing rules written as DuckDB SQL expressions.

They restate ``cleanload.functions.cleanse`` independently, so that the
Spark queries can be checked against plain SQL over the same tables.  Each
builder takes a SQL expression and returns a SQL expression.
"""

from __future__ import annotations

EMAIL_REGEX = r"(?s).+@.{2,}\..{2,}"
AMOUNT_REGEX = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"

DATE_RULES = (
    (r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d", "yyyy-M-d"),
    (r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y", "M/d/yyyy"),
    (r"[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "%Y/%m/%d", "yyyy/M/d"),
    (r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", "%d-%b-%Y", "d-MMM-yyyy"),
)


def trim(c: str) -> str:
    return f"trim({c}, ' ')"


def proper_case(c: str) -> str:
    return f"(upper(left({trim(c)}, 1)) || lower(substr({trim(c)}, 2)))"


def clean_name(c: str) -> str:
    return f"coalesce(nullif({proper_case(c)}, ''), 'Unknown')"


def clean_city(c: str) -> str:
    return f"nullif({proper_case(c)}, '')"


def clean_email(c: str) -> str:
    e = f"lower({trim(c)})"
    return f"(CASE WHEN regexp_full_match({e}, '{EMAIL_REGEX}') THEN {e} END)"


def email_valid(c: str) -> str:
    return (f"coalesce({c} IS NOT NULL AND {trim(c)} <> '' "
            f"AND regexp_full_match({c}, '{EMAIL_REGEX}'), false)")


def format_phone(c: str) -> str:
    d = f"translate({c}, '()-. ', '')"
    return (f"(CASE WHEN regexp_full_match({d}, '[0-9]{{10}}') THEN "
            f"'(' || substr({d}, 1, 3) || ') ' || substr({d}, 4, 3) || '-' || substr({d}, 7, 4) END)")


def clean_state(c: str) -> str:
    return f"nullif(left(upper({trim(c)}), 2), '')"


def parse_date(c: str) -> str:
    t = trim(c)
    branches = " ".join(
        f"WHEN regexp_full_match({t}, '{rx}') THEN CAST(try_strptime({t}, '{fmt}') AS DATE)"
        for rx, fmt, _ in DATE_RULES)
    return f"(CASE {branches} END)"


def date_shape(c: str) -> str:
    t = trim(c)
    branches = " ".join(f"WHEN regexp_full_match({t}, '{rx}') THEN '{label}'"
                        for rx, _, label in DATE_RULES)
    return f"(CASE WHEN {c} IS NULL THEN 'NULL' WHEN {t} = '' THEN 'blank' {branches} ELSE 'other' END)"


def _amount(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{AMOUNT_REGEX}') THEN TRY_CAST({text} AS DECIMAL(10,2)) END)"


def parse_amount(c: str) -> str:
    return _amount(f"replace(replace(replace({c}, '$', ''), ',', ''), ' ', '')")


def parse_amount_as_written(c: str) -> str:
    return _amount(trim(c))


def standardize_status(c: str) -> str:
    low = f"lower({trim(c)})"
    return (f"(CASE {low} WHEN 'completed' THEN 'Completed' WHEN 'pending' THEN 'Pending' "
            f"WHEN 'shipped' THEN 'Shipped' WHEN 'cancelled' THEN 'Cancelled' END)")


def date_text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d')"


def exact_average(total: str, n: str) -> str:
    """Mean of decimal(?,2) values as decimal(16,6), rounded half away from
    zero with integer arithmetic (DuckDB's ``avg`` is a DOUBLE)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    micro = (f"(CASE WHEN {cents} >= 0 THEN (2 * {cents} * 10000 + ({n})) // (2 * ({n})) "
             f"ELSE -((2 * (-{cents}) * 10000 + ({n})) // (2 * ({n}))) END)")
    return f"CAST(CAST({micro} AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6))"


def customer_select(strict_names: bool = False) -> str:
    name = proper_case if strict_names else clean_name
    return ", ".join([
        "customer_id",
        f"{name('first_name')} AS first_name",
        f"{name('last_name')} AS last_name",
        f"{clean_email('email')} AS email",
        f"{format_phone('phone')} AS phone",
        f"{clean_city('city')} AS city",
        f"{clean_state('state')} AS state",
        f"{parse_date('created_date')} AS created_date",
    ])


def order_select() -> str:
    return ", ".join([
        "order_id", "customer_id",
        f"{parse_date('order_date')} AS order_date",
        f"{parse_amount('order_amount')} AS order_amount",
        f"{standardize_status('order_status')} AS order_status",
    ])
