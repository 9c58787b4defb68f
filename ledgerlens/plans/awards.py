"""Film-award queries (table ``film_awards``) and the comma-delimited catalog table session.

The awards export has director_name, ceremony, year, category, outcome and original_language.
Text compares exactly: 'won' and 'Won ' are not 'Won'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import read_table
from ledgerlens.sources.catalog import delimited_table_session
from ledgerlens.session import scratch_path

AWARD_COLUMNS = ("director_name STRING, ceremony STRING, year INT, category STRING, "
                 "outcome STRING, original_language STRING")


def winners_in_year(aw: DataFrame, year: int = 2011) -> DataFrame:
    """Directors of every row won in ``year`` (duplicates kept). Columns: director_name."""
    return aw.where((F.col("year") == F.lit(year)) & (F.col("outcome") == F.lit("Won"))) \
             .select("director_name")


WINNERS_IN_YEAR_SQL = """
SELECT director_name FROM film_awards WHERE year = 2011 AND outcome = 'Won'
"""


def ceremony_categories(aw: DataFrame,
                        ceremony: str = "Berlin International Film Festival") -> DataFrame:
    """Distinct categories of one ceremony. Columns: category."""
    return aw.where(F.col("ceremony") == F.lit(ceremony)).select("category").distinct()


CEREMONY_CATEGORIES_SQL = """
SELECT DISTINCT category FROM film_awards WHERE ceremony = 'Berlin International Film Festival'
"""


def winners_in_language(aw: DataFrame, language: str = "fr") -> DataFrame:
    """Directors of every row won for a film in ``language``. Columns: director_name."""
    return aw.where((F.col("original_language") == F.lit(language))
                    & (F.col("outcome") == F.lit("Won"))).select("director_name")


WINNERS_IN_LANGUAGE_SQL = """
SELECT director_name FROM film_awards WHERE original_language = 'fr' AND outcome = 'Won'
"""


def frequent_directors(aw: DataFrame, above: int = 10) -> DataFrame:
    """(director, outcome) groups with more than ``above`` rows.

    Columns: director_name, outcome, total.
    """
    return (aw.groupBy("director_name", "outcome").agg(F.count(F.lit(1)).alias("total"))
              .where(F.col("total") > F.lit(above)))


FREQUENT_DIRECTORS_SQL = """
SELECT director_name, outcome, count(*) AS total FROM film_awards
GROUP BY director_name, outcome HAVING count(*) > 10
"""


def awards_table_session(spark: SparkSession, awards: DataFrame, location: str,
                         table: str = "director_movies") -> DataFrame:
    """Declare the comma-delimited awards table at ``location``, load ``awards``, drop it.

    Every input row is appended as it is (a header line in the input stays a row). Returns the
    table's content as read from its files, which stay after the drop.
    """
    return delimited_table_session(spark, table, AWARD_COLUMNS, location, awards)


AWARDS_TABLE_SESSION_SQL = """
SELECT director_name, ceremony, year, category, outcome, original_language FROM film_awards
"""


def _aw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_awards")


def winners_in_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners_in_year(_aw(spark, data_dir))


def ceremony_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ceremony_categories(_aw(spark, data_dir))


def winners_in_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return winners_in_language(_aw(spark, data_dir))


def frequent_directors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_directors(_aw(spark, data_dir))


def awards_table_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return awards_table_session(spark, _aw(spark, data_dir), scratch_path(spark, "awards"))
