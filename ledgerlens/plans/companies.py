"""Company-directory reports (table ``company_profiles``).

The export has name, domain, year_founded, industry, size_range, country, linkedin_url,
current_employee_estimate, total_employee_estimate and line_no (later lines are newer). A stray
header line appears as a row whose name is 'name'; every report ignores rows named 'name' in
any letter case. Text compares exactly; a known country is neither NULL nor ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import count_by, last_per_key, top_k
from ledgerlens.sources import read_table


def not_header(name: Column | None = None) -> Column:
    """False for a stray header line (name 'name' in any case); NULL names are kept."""
    name = F.col("name") if name is None else name
    return ~F.coalesce(F.lower(name) == F.lit("name"), F.lit(False))


def known_country(country: Column | None = None) -> Column:
    """Country neither NULL nor ''."""
    country = F.col("country") if country is None else country
    return country.isNotNull() & (country != F.lit(""))


def listings(co: DataFrame) -> DataFrame:
    """Company rows without stray header lines."""
    return co.where(not_header())


def old_companies_by_country(co: DataFrame, before: int = 1980) -> DataFrame:
    """Per known country, the sorted names of companies founded before ``before``.

    Repeats are kept. The list is built with a map-side partial ``collect_list``; one country's
    list is one row, so very large countries should use ``old_companies_by_country_rows``.
    Columns: country, names.
    """
    return _old_companies(co, before).groupBy("country").agg(F.sort_array(F.collect_list("name")).alias("names"))


def old_companies_by_country_rows(co: DataFrame, before: int = 1980) -> DataFrame:
    """Unnested form of ``old_companies_by_country``: one (country, name) row per company.

    Sorted by country and name over ranges of both, so a large country is spread over many tasks.
    """
    return _old_companies(co, before).orderBy("country", "name")


def _old_companies(co: DataFrame, before: int) -> DataFrame:
    return (listings(co)
            .where((F.col("year_founded") < F.lit(before)) & known_country())
            .select("country", "name"))


OLD_COMPANY_NAMES_SQL = """
SELECT country, name FROM company_profiles
WHERE lower(name) IS DISTINCT FROM 'name' AND year_founded < 1980
  AND country IS NOT NULL AND country <> ''
"""

OLD_COMPANIES_BY_COUNTRY_SQL = """
SELECT country, list_sort(list(name)) AS names FROM company_profiles
WHERE lower(name) IS DISTINCT FROM 'name' AND year_founded < 1980
  AND country IS NOT NULL AND country <> ''
GROUP BY country
"""


def large_companies_founded(co: DataFrame, lo: int = 1990, hi: int = 2000,
                            size: str = "10001+") -> DataFrame:
    """Names of companies in one size band founded in [lo, hi]. Columns: name."""
    return (listings(co)
            .where(F.col("year_founded").between(lo, hi) & (F.col("size_range") == F.lit(size)))
            .select("name"))


LARGE_COMPANIES_FOUNDED_SQL = """
SELECT name FROM company_profiles
WHERE lower(name) IS DISTINCT FROM 'name' AND year_founded BETWEEN 1990 AND 2000
  AND size_range = '10001+'
"""


def _top_groups(rows: DataFrame, key: str, name: str, k: int) -> DataFrame:
    counted = count_by(rows.select(F.col(key).alias(name)), [name], "companies")
    ranked = top_k(counted, [F.col("companies").desc(), F.col(name).asc_nulls_last()], k)
    return ranked.select("rank", name, "companies")


def top_industries_with_country(co: DataFrame, k: int = 5) -> DataFrame:
    """The k industries with most listings that have a known country.

    Columns: rank, industry, companies.
    """
    return _top_groups(listings(co).where(known_country()), "industry", "industry", k)


TOP_INDUSTRIES_WITH_COUNTRY_SQL = """
SELECT CAST(rk AS INTEGER) AS rank, industry, companies FROM (
  SELECT industry, count(*) AS companies,
         row_number() OVER (ORDER BY count(*) DESC, industry ASC NULLS LAST) AS rk
  FROM company_profiles
  WHERE lower(name) IS DISTINCT FROM 'name' AND country IS NOT NULL AND country <> ''
  GROUP BY industry)
WHERE rk <= 5
"""


def top_countries_for_industry(co: DataFrame, industry: str = "facilities services",
                               k: int = 5) -> DataFrame:
    """The k known countries with most listings in one industry.

    Columns: rank, country, companies.
    """
    rows = listings(co).where((F.col("industry") == F.lit(industry)) & known_country())
    return _top_groups(rows, "country", "country", k)


TOP_COUNTRIES_FOR_INDUSTRY_SQL = """
SELECT CAST(rk AS INTEGER) AS rank, country, companies FROM (
  SELECT country, count(*) AS companies,
         row_number() OVER (ORDER BY count(*) DESC, country ASC NULLS LAST) AS rk
  FROM company_profiles
  WHERE lower(name) IS DISTINCT FROM 'name' AND industry = 'facilities services'
    AND country IS NOT NULL AND country <> ''
  GROUP BY country)
WHERE rk <= 5
"""


def companies_founded_before(co: DataFrame, before: int = 1980) -> DataFrame:
    """Every listing founded before ``before`` with the number of such listings on each row.

    The total is a scalar subquery: Spark computes it once and inlines the number, so no
    window over the whole table (and no single-task partition) is needed.
    Columns: name, total.
    """
    rows = listings(co).where(F.col("year_founded") < F.lit(before))
    total = rows.select(F.count(F.lit(1))).scalar()
    return rows.select("name", total.alias("total"))


COMPANIES_FOUNDED_BEFORE_SQL = """
SELECT name, count(*) OVER () AS total FROM company_profiles
WHERE lower(name) IS DISTINCT FROM 'name' AND year_founded < 1980
"""


def top_employers(co: DataFrame, k: int = 5) -> DataFrame:
    """The k companies with the largest total employee estimate on their latest listing.

    company_key = name + '-' + domain; per key the listing with the largest line_no wins even
    when its count is smaller. Rows with NULL domain or estimate are skipped.
    Columns: rank, company_key, employees.
    """
    rows = listings(co).where(F.col("domain").isNotNull()
                              & F.col("total_employee_estimate").isNotNull())
    latest = (rows.groupBy(F.concat_ws("-", "name", "domain").alias("company_key"))
                  .agg(F.max_by("total_employee_estimate", "line_no").alias("employees")))
    ranked = top_k(latest, [F.col("employees").desc(), F.col("company_key").asc()], k)
    return ranked.select("rank", "company_key", "employees")


TOP_EMPLOYERS_SQL = """
WITH l AS (
  SELECT name || '-' || domain AS company_key,
         arg_max(total_employee_estimate, line_no) AS employees
  FROM company_profiles
  WHERE lower(name) IS DISTINCT FROM 'name' AND domain IS NOT NULL
    AND total_employee_estimate IS NOT NULL
  GROUP BY 1)
SELECT CAST(rk AS INTEGER) AS rank, company_key, employees FROM (
  SELECT *, row_number() OVER (ORDER BY employees DESC, company_key ASC) AS rk FROM l)
WHERE rk <= 5
"""


def top_industries(co: DataFrame, k: int = 5) -> DataFrame:
    """The k industries with most listings overall ('' and NULL are groups).

    Columns: rank, industry, companies.
    """
    return _top_groups(listings(co), "industry", "industry", k)


TOP_INDUSTRIES_SQL = """
SELECT CAST(rk AS INTEGER) AS rank, industry, companies FROM (
  SELECT industry, count(*) AS companies,
         row_number() OVER (ORDER BY count(*) DESC, industry ASC NULLS LAST) AS rk
  FROM company_profiles WHERE lower(name) IS DISTINCT FROM 'name'
  GROUP BY industry)
WHERE rk <= 5
"""


def company_latest_profiles(co: DataFrame) -> DataFrame:
    """One row per (name, domain), null-safe: the whole listing with the largest line_no."""
    return last_per_key(listings(co), ["name", "domain"], "line_no")


COMPANY_LATEST_PROFILES_SQL = """
SELECT name, domain, year_founded, industry, size_range, country, linkedin_url,
       current_employee_estimate, total_employee_estimate, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY name, domain ORDER BY line_no DESC) AS rk
      FROM company_profiles WHERE lower(name) IS DISTINCT FROM 'name')
WHERE rk = 1
"""


def _co(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "company_profiles")


def old_company_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each company founded before 1980 in a known country."""
    return old_companies_by_country_rows(read_table(spark, data_dir, "company_profiles"))


def old_companies_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return old_companies_by_country(_co(spark, data_dir))


def large_companies_founded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return large_companies_founded(_co(spark, data_dir))


def top_industries_with_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_industries_with_country(_co(spark, data_dir))


def top_countries_for_industry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_countries_for_industry(_co(spark, data_dir))


def companies_founded_before_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return companies_founded_before(_co(spark, data_dir))


def top_employers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_employers(_co(spark, data_dir))


def top_industries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_industries(_co(spark, data_dir))


def company_latest_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_latest_profiles(_co(spark, data_dir))
