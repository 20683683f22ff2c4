"""The proper-case and phone-format cleansers as SQL functions.

They are SQL-bodied functions, so Catalyst inlines them into the calling
query: no Python worker is involved and whole-stage codegen covers them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

PROPER_CASE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION proper_case(text STRING)
RETURNS STRING
RETURN concat(upper(left(trim(text), 1)), lower(substr(trim(text), 2)))
"""

FORMAT_PHONE_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION format_phone(text STRING)
RETURNS STRING
RETURN CASE
  WHEN length(translate(text, '()-. ', '')) = 10
   AND translate(text, '()-. ', '') NOT RLIKE '[^0-9]'
  THEN concat('(', substr(translate(text, '()-. ', ''), 1, 3), ') ',
              substr(translate(text, '()-. ', ''), 4, 3), '-',
              substr(translate(text, '()-. ', ''), 7, 4))
END
"""


def register_functions(spark: SparkSession) -> None:
    """Register ``proper_case`` and ``format_phone`` for SQL callers,
    replacing earlier definitions of the same names."""
    spark.sql(PROPER_CASE_SQL)
    spark.sql(FORMAT_PHONE_SQL)
