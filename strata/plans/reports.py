"""Report jobs over one load of the brewery directory.

Each job reads the raw snapshot table from ``data_dir``, picks load ``load_id``
(default: the newest) and returns a DataFrame.  ``*_SQL`` constants state the
same results in plain SQL over tables named as stored; the tests compare the
two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import blank_to
from strata.operators import summary as S
from strata.plans.layers import summary_of
from strata.schema import LOAD
from strata.sources.sizing import broadcast_if_small
from strata.sources.tables import brewery_loads, brewery_types, load_ids, rows_of_load
from strata.workdir import shared_dir


def _load(spark, data_dir, load_id):
    return rows_of_load(brewery_loads(spark, data_dir), load_id)


def city_totals(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Breweries and distinct types per (country, state, city): the size of
    each curated-table partition."""
    return S.city_totals(_load(spark, data_dir, load_id))


def top_cities_by_total(spark: SparkSession, data_dir: str, load_id: int | None = None, k: int = 10) -> DataFrame:
    """The k places with the most breweries over all types."""
    return S.top_cities_by_total(_load(spark, data_dir, load_id), k)


def distinct_places_per_country(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Distinct city names and (state, city) places per country."""
    return S.distinct_places_per_country(_load(spark, data_dir, load_id))


def summary_rollup(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Totals overall, per country, per state and per city in one table."""
    return S.summary_rollup(_load(spark, data_dir, load_id))


def type_mix_by_country(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Share of each brewery type within each country."""
    return S.type_mix_by_country(_load(spark, data_dir, load_id))


def contact_completeness(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Share of breweries per country with a phone, a website and coordinates."""
    return S.contact_completeness(_load(spark, data_dir, load_id))


def summary_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary counts of every stored load, to follow them over time."""
    return S.summary_by_load(brewery_loads(spark, data_dir))


def summary_changes(spark: SparkSession, data_dir: str, load_a: int | None = None, load_b: int | None = None) -> DataFrame:
    """Groups whose counts differ between two loads (default: the two newest)."""
    df = brewery_loads(spark, data_dir)
    if load_a is None or load_b is None:
        ids = load_ids(df)
        load_a, load_b = (ids[-2:] * 2)[:2] if ids else (0, 0)
    return S.summary_changes(df, load_a, load_b)


def gold_summary(spark: SparkSession, data_dir: str, load_id: int | None = None, at=None) -> DataFrame:
    """Gold rows of one load, validated (raises on an invalid id or name)."""
    return summary_of(_load(spark, data_dir, load_id), at=at)


def country_frequency(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Summary rows and summed counts per country."""
    return S.country_frequency(gold_summary(spark, data_dir, load_id))


def gold_report(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """The report's four answers (top group, most and least frequent country,
    distinct cities) as one small table.  The summary is computed once."""
    shared_dir(spark)
    return S.gold_report(gold_summary(spark, data_dir, load_id).checkpoint(eager=True))


def gold_top_k(spark: SparkSession, data_dir: str, load_id: int | None = None, k: int = 10) -> DataFrame:
    """The k summary rows with the highest counts, ranked."""
    gold = gold_summary(spark, data_dir, load_id)
    return S.top_k(gold, "brewery_count", ["country", "state", "city", "brewery_type"], k)


# --- Reference SQL over the stored tables -------------------------------------

_LATEST = f"(SELECT max({LOAD}) FROM brewery_loads)"


def _filled(where: str) -> str:
    return f"""
  SELECT *,
    CASE WHEN country IS NULL OR country = '' THEN 'unknown' ELSE country END AS f_country,
    CASE WHEN state IS NULL OR state = '' THEN 'unknown' ELSE state END AS f_state,
    CASE WHEN city IS NULL OR city = '' THEN 'unknown' ELSE city END AS f_city
  FROM brewery_loads WHERE {where}"""


_LATEST_FILLED = _filled(f"load_id = {_LATEST}")

CITY_TOTALS_SQL = f"""
WITH r AS ({_LATEST_FILLED})
SELECT f_country AS country, f_state AS state, f_city AS city,
       count(*) AS n_breweries, count(DISTINCT brewery_type) AS n_types
FROM r GROUP BY 1, 2, 3
"""

TOP_CITIES_BY_TOTAL_SQL = f"""
WITH r AS ({_LATEST_FILLED}),
t AS (SELECT f_country AS country, f_state AS state, f_city AS city, count(*) AS n_breweries
      FROM r GROUP BY 1, 2, 3)
SELECT CAST(row_number() OVER (ORDER BY n_breweries DESC, country, state, city) AS INTEGER) AS rank,
       country, state, city, n_breweries
FROM t ORDER BY n_breweries DESC, country, state, city LIMIT 10
"""

DISTINCT_PLACES_PER_COUNTRY_SQL = f"""
WITH r AS ({_LATEST_FILLED})
SELECT f_country AS country, count(DISTINCT f_city) AS n_city_names,
       count(DISTINCT (f_state, f_city)) AS n_places, count(*) AS n_breweries
FROM r GROUP BY 1
"""

SUMMARY_ROLLUP_SQL = f"""
WITH r AS ({_LATEST_FILLED})
SELECT 'all' AS level, NULL AS country, NULL AS state, NULL AS city, count(*) AS n_breweries FROM r
UNION ALL SELECT 'country', f_country, NULL, NULL, count(*) FROM r GROUP BY f_country
UNION ALL SELECT 'state', f_country, f_state, NULL, count(*) FROM r GROUP BY f_country, f_state
UNION ALL SELECT 'city', f_country, f_state, f_city, count(*) FROM r GROUP BY f_country, f_state, f_city
"""

TYPE_MIX_BY_COUNTRY_SQL = f"""
WITH r AS ({_LATEST_FILLED}),
g AS (SELECT f_country AS country, brewery_type, count(*) AS n_breweries FROM r GROUP BY 1, 2)
SELECT country, brewery_type, n_breweries,
       n_breweries / sum(n_breweries) OVER (PARTITION BY country) AS share
FROM g
"""

CONTACT_COMPLETENESS_SQL = f"""
WITH r AS ({_LATEST_FILLED})
SELECT f_country AS country, count(*) AS n_breweries,
  avg(CASE WHEN phone IS NOT NULL AND phone <> '' THEN 1.0 ELSE 0.0 END) AS with_phone,
  avg(CASE WHEN website_url IS NOT NULL AND website_url <> '' THEN 1.0 ELSE 0.0 END) AS with_website,
  avg(CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN 1.0 ELSE 0.0 END) AS with_coordinates
FROM r GROUP BY 1
"""

SUMMARY_BY_LOAD_SQL = f"""
WITH r AS ({_filled("true")})
SELECT load_id, f_country AS country, f_state AS state, f_city AS city, brewery_type,
       count(*) AS brewery_count
FROM r GROUP BY 1, 2, 3, 4, 5
"""

SUMMARY_CHANGES_SQL = f"""
WITH ab AS (SELECT DISTINCT load_id FROM brewery_loads ORDER BY load_id DESC LIMIT 2),
r AS ({_filled("load_id IN (SELECT load_id FROM ab)")}),
g AS (SELECT f_country AS country, f_state AS state, f_city AS city, brewery_type,
        count(*) FILTER (WHERE load_id = (SELECT min(load_id) FROM ab)) AS count_a,
        count(*) FILTER (WHERE load_id = (SELECT max(load_id) FROM ab)) AS count_b
      FROM r GROUP BY 1, 2, 3, 4)
SELECT *, count_b - count_a AS delta FROM g WHERE count_a <> count_b
"""

_GOLD = f"""
  SELECT f_country AS country, f_state AS state, f_city AS city, brewery_type,
         count(*) AS brewery_count
  FROM ({_LATEST_FILLED}) GROUP BY 1, 2, 3, 4"""

COUNTRY_FREQUENCY_SQL = f"""
WITH g AS ({_GOLD})
SELECT country, count(*) AS n_groups, CAST(sum(brewery_count) AS BIGINT) AS n_breweries
FROM g GROUP BY 1
"""

GOLD_TOP_K_SQL = f"""
WITH g AS ({_GOLD})
SELECT CAST(row_number() OVER (ORDER BY brewery_count DESC, country, state, city,
              brewery_type NULLS LAST) AS INTEGER) AS rank,
       country, state, city, brewery_type, brewery_count
FROM g ORDER BY brewery_count DESC, country, state, city, brewery_type NULLS LAST LIMIT 10
"""

GOLD_REPORT_SQL = f"""
WITH g AS ({_GOLD}),
f AS (SELECT country, count(*) AS n FROM g GROUP BY 1),
top AS (SELECT 'top_group' AS metric, city AS label, brewery_count AS value FROM g
        ORDER BY brewery_count DESC, country, state, city, brewery_type NULLS LAST LIMIT 1),
most AS (SELECT 'most_frequent_country' AS metric, country AS label, n AS value FROM f
         ORDER BY n DESC, country LIMIT 1),
least AS (SELECT 'least_frequent_country' AS metric, country AS label, n AS value FROM f
          ORDER BY n, country LIMIT 1)
SELECT * FROM top UNION ALL SELECT * FROM most UNION ALL SELECT * FROM least
UNION ALL SELECT 'distinct_cities', NULL, count(DISTINCT city) FROM g
"""


def open_breweries_by_country(spark: SparkSession, data_dir: str, load_id: int | None = None) -> DataFrame:
    """Per country: breweries whose type is documented as open, as closed or
    planned, or not documented at all, and the open share."""
    rows = _load(spark, data_dir, load_id).select(blank_to("country").alias("country"), "brewery_type")
    types = broadcast_if_small(brewery_types(spark, data_dir).select(F.col("type_code").alias("brewery_type"), "is_open"))
    j = rows.join(types, "brewery_type", "left")
    out = j.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_breweries"),
        F.count_if(F.col("is_open")).alias("n_open"),
        F.count_if(~F.col("is_open")).alias("n_not_open"),
        F.count_if(F.col("is_open").isNull()).alias("n_undocumented"),
    )
    return out.withColumn("open_share", F.col("n_open") / F.col("n_breweries"))


OPEN_BREWERIES_BY_COUNTRY_SQL = f"""
WITH r AS ({_LATEST_FILLED})
SELECT f_country AS country, count(*) AS n_breweries,
  count(*) FILTER (WHERE t.is_open) AS n_open,
  count(*) FILTER (WHERE NOT t.is_open) AS n_not_open,
  count(*) FILTER (WHERE t.is_open IS NULL) AS n_undocumented,
  count(*) FILTER (WHERE t.is_open) / count(*) AS open_share
FROM r LEFT JOIN brewery_types t ON r.brewery_type = t.type_code GROUP BY 1
"""
