"""Column cleansers: the typing and standardising rules of the load.

Every cleanser is a plain ``Column -> Column`` builder made only of Spark
built-in expressions, so a whole projection of them stays inside one
whole-stage-codegen span and never leaves the JVM.  Bad *values* become NULL;
no cleanser ever raises (ANSI mode is respected through the ``try_`` forms).

Conventions shared by all rules:

* "trim" removes leading and trailing U+0020 spaces only.  Tabs and no-break
  spaces are data and are kept (Spark's ``trim`` behaves exactly like this).
* Case mapping is Unicode and locale-free (``upper``/``lower``).
* Regular expressions anchor with ``\\z`` because ``$`` would also match before
  a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Target widths of the reporting tables, in characters (code points).
CUSTOMER_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "email": 100,
    "phone": 20,
    "city": 50,
    "state": 2,
}
ORDER_WIDTHS = {"order_status": 20}

# Pattern an email must match: at least one character, '@', at least two
# characters, '.', at least two characters (any characters, newlines included).
EMAIL_LIKE = "%_@__%.__%"

# Characters the phone rule deletes before checking for ten digits.
PHONE_STRIP_CHARS = "()-. "

# Characters the amount rule deletes anywhere in the text before converting.
AMOUNT_STRIP_CHARS = "$, "

# An amount after stripping: optional sign, digits with at most one point and
# at least one digit.
AMOUNT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# Accepted date layouts, month first where ambiguous.  Each entry is the regex
# that must match the whole trimmed text and the Spark pattern that parses it.
# M and d take one or two digits, yyyy four, MMM an English month abbreviation.
DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z", "yyyy/M/d"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}\z", "d-MMM-yyyy"),
)

# Standard order statuses, keyed by their lower-cased spelling.
STANDARD_STATUSES = {
    "completed": "Completed",
    "pending": "Pending",
    "shipped": "Shipped",
    "cancelled": "Cancelled",
}

DEFAULT_NAME = "Unknown"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def is_blank(c) -> Column:
    """True when the value is non-NULL and empty after trimming spaces."""
    return _col(c).isNotNull() & (trim_spaces(c) == F.lit(""))


def proper_case(c) -> Column:
    """Trim, then upper-case the first character and lower-case all the rest.

    ``'New York'`` gives ``'New york'``: unlike ``initcap`` only the very first
    character is capitalised.  NULL stays NULL and a blank gives ``''``.
    """
    t = trim_spaces(c)
    return F.concat(F.upper(F.left(t, F.lit(1))), F.lower(F.substr(t, F.lit(2))))


def clean_name(c, default: str = DEFAULT_NAME) -> Column:
    """Proper case, with NULL or blank replaced by ``default``."""
    return F.coalesce(F.nullif(proper_case(c), F.lit("")), F.lit(default))


def clean_city(c) -> Column:
    """Proper case, with blank replaced by NULL."""
    return F.nullif(proper_case(c), F.lit(""))


def clean_email(c) -> Column:
    """Lower-cased trimmed email, kept only when it matches ``EMAIL_LIKE``."""
    e = F.lower(trim_spaces(c))
    return F.when(e.like(EMAIL_LIKE), e)


def email_looks_valid(c) -> Column:
    """Assessment form of the email check: the *untrimmed* value must be
    non-NULL, not blank, and match ``EMAIL_LIKE``."""
    col = _col(c)
    return F.coalesce(col.like(EMAIL_LIKE) & ~is_blank(col), F.lit(False))


def format_phone(c) -> Column:
    """Delete ``( ) - .`` and spaces; exactly ten ASCII digits give
    ``(ddd) ddd-dddd``, anything else (``+1 ...``, extensions, 7 digits) NULL."""
    d = F.translate(_col(c), PHONE_STRIP_CHARS, "")
    return F.when(
        d.rlike(r"^[0-9]{10}\z"),
        F.concat(
            F.lit("("), F.substr(d, F.lit(1), F.lit(3)), F.lit(") "),
            F.substr(d, F.lit(4), F.lit(3)), F.lit("-"),
            F.substr(d, F.lit(7), F.lit(4)),
        ),
    )


def clean_code(c, width: int = 2) -> Column:
    """Trim, upper-case and keep the first ``width`` characters; blank gives
    NULL.  No lookup is done, so ``'Texas'`` becomes ``'TE'``."""
    return F.nullif(F.left(F.upper(trim_spaces(c)), F.lit(width)), F.lit(""))


def clean_state(c) -> Column:
    return clean_code(c, 2)


def parse_date(c) -> Column:
    """Convert mixed-format date text to a date; anything else is NULL.

    The trimmed text must be wholly one of ``DATE_FORMATS`` and name a real
    calendar date (``2023-02-30`` and day-first ``13/01/2023`` give NULL).
    """
    t = trim_spaces(c)
    return F.coalesce(*[
        F.when(t.rlike(regex), F.call_function("try_to_date", t, F.lit(fmt)))
        for regex, fmt in DATE_FORMATS
    ])


def other_day_first_date(c) -> Column:
    """The date that slashed text such as ``03/04/2021`` names when its day comes first,
    if that is a real date other than the one ``parse_date`` gives; else NULL."""
    t = trim_spaces(c)
    regex = next(regex for regex, fmt in DATE_FORMATS if fmt == "M/d/yyyy")
    return F.nullif(F.when(t.rlike(regex), F.call_function("try_to_date", t, F.lit("d/M/yyyy"))), parse_date(c))


def date_shape(c) -> Column:
    """Name the text layout of a raw date value, valid date or not:
    ``NULL``, ``blank``, one of the accepted layouts, or ``other``."""
    t = trim_spaces(c)
    branches = F.when(_col(c).isNull(), F.lit("NULL")).when(t == F.lit(""), F.lit("blank"))
    for regex, fmt in DATE_FORMATS:
        branches = branches.when(t.rlike(regex), F.lit(fmt))
    return branches.otherwise(F.lit("other"))


def _amount_from_text(text: Column, precision: int, scale: int) -> Column:
    return F.when(
        text.rlike(AMOUNT_PATTERN),
        text.try_cast(f"decimal({precision},{scale})"),
    )


def parse_amount(c, precision: int = 10, scale: int = 2) -> Column:
    """Load form of the amount rule: delete ``$``, ``,`` and spaces anywhere,
    then convert, rounding half away from zero.  Failure or overflow is NULL,
    so ``'$1,200.50'`` gives 1200.50 and ``'1e3'`` or ``'USD 12.00'`` NULL."""
    return _amount_from_text(F.translate(_col(c), AMOUNT_STRIP_CHARS, ""), precision, scale)


def misplaced_comma(c) -> Column:
    """Whether some comma of an amount can't be a group separator: it comes after a
    point or has not exactly three digits behind it, like the decimal comma of ``12,50``."""
    return _col(c).rlike(r"(?s)\..*,|,(?![0-9]{3}(?![0-9]))")


def parse_amount_as_written(c, precision: int = 10, scale: int = 2) -> Column:
    """Assessment form of the amount rule: only outer spaces are removed, so
    currency signs and group separators make the value unconvertible."""
    return _amount_from_text(trim_spaces(c), precision, scale)


def standardize(c, values: dict[str, str] = STANDARD_STATUSES) -> Column:
    """Map trimmed text, ignoring case, to a standard value; else NULL."""
    low = F.lower(trim_spaces(c))
    out = None
    for key, standard in values.items():
        out = (F.when(low == F.lit(key), F.lit(standard)) if out is None
               else out.when(low == F.lit(key), F.lit(standard)))
    return out


def standardize_status(c) -> Column:
    return standardize(c, STANDARD_STATUSES)


def date_text(c) -> Column:
    """Render a date as ``yyyy-MM-dd`` text (NULL stays NULL)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def amount_text(c) -> Column:
    """Render a decimal as plain text with its scale, e.g. ``'-12.00'``."""
    return _col(c).cast("string")


def too_wide(c, width: int) -> Column:
    """True when a non-NULL value has more than ``width`` characters."""
    return F.coalesce(F.length(_col(c)) > F.lit(width), F.lit(False))


def cleanse_customer_columns(strict_names: bool = False) -> dict[str, Column]:
    """Ordered mapping of reporting customer column to its cleansing
    expression over the raw customer columns.

    ``strict_names`` gives names bare proper case (NULL stays NULL, blank gives
    ``''``) instead of defaulting them to ``'Unknown'``.
    """
    name = proper_case if strict_names else clean_name
    return {
        "customer_id": F.col("customer_id"),
        "first_name": name("first_name"),
        "last_name": name("last_name"),
        "email": clean_email("email"),
        "phone": format_phone("phone"),
        "city": clean_city("city"),
        "state": clean_state("state"),
        "created_date": parse_date("created_date"),
    }


def cleanse_order_columns() -> dict[str, Column]:
    """Ordered mapping of reporting order column to its cleansing expression."""
    return {
        "order_id": F.col("order_id"),
        "customer_id": F.col("customer_id"),
        "order_date": parse_date("order_date"),
        "order_amount": parse_amount("order_amount"),
        "order_status": standardize_status("order_status"),
    }


def apply_mapping(df, mapping: dict[str, Column]):
    """Apply a column mapping as one projection."""
    return df.select(*[expr.alias(name) for name, expr in mapping.items()])
