"""Batch jobs for keyword search over one day's sales, with facets and paging.

Sales come from the table by day that the continuous sale job keeps, if ``sale_table`` names its folder: only
the day's partition is then read. Otherwise they are worked out from the change log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailpulse.operators import search
from retailpulse.plans import sales as sale_plans
from retailpulse.plans.common import DEFAULT_KEYWORD, as_date
from retailpulse.plans.sales import SALES_CTE
from retailpulse.streaming.jobs import read_sale_table


def _matches(spark: SparkSession, data_dir: str, date, keyword: str | None, sale_table: str | None) -> DataFrame:
    kw = DEFAULT_KEYWORD if keyword is None else keyword
    found = read_sale_table(spark, sale_table, [as_date(date)]) if sale_table else sale_plans.sale_details(spark, data_dir)
    return search.sale_keyword_filter(found, as_date(date), kw)


def sale_keyword_filter(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None, sale_table: str | None = None) -> DataFrame:
    """One day's sales whose product name holds every word of the keyword."""
    return _matches(spark, data_dir, date, keyword, sale_table)


def sale_match_count(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None, sale_table: str | None = None) -> DataFrame:
    """Number of matching sale rows."""
    return search.sale_match_count(_matches(spark, data_dir, date, keyword, sale_table))


def sale_gender_facet(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None, sale_table: str | None = None) -> DataFrame:
    """Matches of the two most frequent buyer genders, labelled."""
    return search.sale_gender_facet(_matches(spark, data_dir, date, keyword, sale_table))


def sale_age_facet(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None, sale_table: str | None = None) -> DataFrame:
    """Matches of the hundred most frequent buyer ages."""
    return search.sale_age_facet(_matches(spark, data_dir, date, keyword, sale_table))


def sale_age_bands(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None, sale_table: str | None = None) -> DataFrame:
    """The age facet in three bands."""
    return search.sale_age_bands(spark, sale_age_facet(spark, data_dir, date, keyword, sale_table))


def sale_facet_shares(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None, sale_table: str | None = None) -> DataFrame:
    """Percent shares of the gender buckets and age bands."""
    m = _matches(spark, data_dir, date, keyword, sale_table)
    return search.sale_facet_shares(search.sale_gender_facet(m),
                                    search.sale_age_bands(spark, search.sale_age_facet(m)))


def sale_page(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None,
              page: int = 1, size: int = 20, sale_table: str | None = None) -> DataFrame:
    """One page of the matches, ordered by creation time and ids."""
    search.check_page(page, size)
    return search.sale_page(_matches(spark, data_dir, date, keyword, sale_table), page, size)


def sale_search_report(spark: SparkSession, data_dir: str, date=None, keyword: str | None = None,
                       page: int = 1, size: int = 20, sale_table: str | None = None) -> DataFrame:
    """The whole search answer in one row: total, gender and age statistics, and one page."""
    search.check_page(page, size)
    return search.sale_search_report(_matches(spark, data_dir, date, keyword, sale_table), page, size)


MATCHES_CTE = SALES_CTE + """,
matches AS (
  SELECT * FROM sales
  WHERE dt = DATE '2025-11-05'
    AND len(regexp_extract_all(lower('手机'), '\\p{Han}|[\\p{L}\\p{N}]+')) > 0
    AND list_has_all(
          regexp_extract_all(regexp_replace(lower(sku_name), '(\\p{Han})', ' \\1 ', 'g'), '\\p{Han}|[\\p{L}\\p{N}]+'),
          regexp_extract_all(regexp_replace(lower('手机'), '(\\p{Han})', ' \\1 ', 'g'), '\\p{Han}|[\\p{L}\\p{N}]+'))
)"""

SALE_KEYWORD_FILTER_SQL = "WITH " + MATCHES_CTE + """
SELECT * FROM matches"""

SALE_MATCH_COUNT_SQL = "WITH " + MATCHES_CTE + """
SELECT count(*) AS total FROM matches"""

_GENDER = MATCHES_CTE + """,
g AS (SELECT user_gender, count(*) AS n FROM matches WHERE user_gender IS NOT NULL
      GROUP BY user_gender ORDER BY n DESC, user_gender LIMIT 2),
gender_facet AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, user_gender) AS INTEGER) AS rank, user_gender,
         CASE user_gender WHEN 'M' THEN '男' WHEN 'F' THEN '女' ELSE '未知' END AS label, n FROM g)"""

_AGES = """,
age_facet AS (SELECT user_age, count(*) AS n FROM matches WHERE user_age IS NOT NULL
              GROUP BY user_age ORDER BY n DESC, user_age LIMIT 100),
bands AS (SELECT * FROM (VALUES (1, '20岁以下'), (2, '20岁到30岁'), (3, '30岁以上')) t(position, band)),
age_bands AS (
  SELECT b.position, b.band, CAST(coalesce(sum(a.n), 0) AS BIGINT) AS n
  FROM bands b LEFT JOIN age_facet a
    ON (b.position = 1 AND a.user_age < 20) OR (b.position = 2 AND a.user_age >= 20 AND a.user_age < 30)
    OR (b.position = 3 AND a.user_age >= 30)
  GROUP BY b.position, b.band)"""

SALE_GENDER_FACET_SQL = "WITH " + _GENDER + """
SELECT rank, user_gender, label, n FROM gender_facet"""

SALE_AGE_FACET_SQL = "WITH " + MATCHES_CTE + _AGES + """
SELECT user_age, n FROM age_facet"""

SALE_AGE_BANDS_SQL = "WITH " + MATCHES_CTE + _AGES + """
SELECT position, band, n FROM age_bands"""

SALE_FACET_SHARES_SQL = "WITH " + _GENDER + _AGES + """,
r AS (SELECT 'gender' AS facet, label AS name, n FROM gender_facet
      UNION ALL SELECT 'age', band, n FROM age_bands)
SELECT facet, name, n,
       CASE WHEN sum(n) OVER (PARTITION BY facet) > 0
            THEN CAST(round(CAST(n AS DECIMAL(38,6)) * 100 / sum(n) OVER (PARTITION BY facet), 1) AS DECIMAL(4,1))
       END AS share
FROM r"""

SALE_PAGE_SQL = "WITH " + MATCHES_CTE + """
SELECT position, order_detail_id, order_id, create_time, user_id, sku_id, sku_name, sku_price,
       user_gender, user_age, dt
FROM (SELECT CAST(row_number() OVER (ORDER BY create_time, order_id, order_detail_id) AS BIGINT) AS position, *
      FROM matches)
WHERE position BETWEEN 1 AND 20"""
