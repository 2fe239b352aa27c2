"""Film catalogue jobs: genre code table, decoded genres and the typed catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_dir
from tidemark.sources import read_table
from tidemark.sources.catalogue import clean_catalogue, decode_genres, genre_codes
from tidemark.sources.sinks import write_table


def genre_code_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre code-to-name lookup, blank lines dropped; a repeated code fails the job."""
    return genre_codes(read_table(spark, tables_dir, "genres"))


def film_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film with the names of its set genre flags, in ascending code order."""
    codes = genre_codes(read_table(spark, tables_dir, "genres"))
    return decode_genres(read_table(spark, tables_dir, "films"), codes).select("film_id", "title", "genres")


def film_catalogue_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed catalogue (trimmed titles, parsed release dates, genre names),
    written as a parquet table and returned as read back from it."""
    codes = genre_codes(read_table(spark, tables_dir, "genres"))
    catalogue = clean_catalogue(read_table(spark, tables_dir, "films"), codes)
    path = write_table(catalogue, f"{run_dir(spark, 'film_catalogue')}/catalogue")
    return spark.read.parquet(path)


# What each job returns, stated in SQL (DuckDB dialect) over the raw tables; the tests compare the jobs with it.

GENRE_CODE_TABLE_SQL = """
SELECT genre_code, genre_name FROM genres WHERE genre_name <> '' AND genre_code IS NOT NULL
"""

_FLAGS_SQL = ", ".join(f"flag_{j:02d}" for j in range(19))

FILM_GENRES_SQL = f"""
WITH codes AS ({GENRE_CODE_TABLE_SQL}),
fg AS (SELECT film_id, j FROM (SELECT film_id, [{_FLAGS_SQL}] AS flags FROM films), range(0, 19) AS g(j)
       WHERE flags[j + 1] = 1),
named AS (SELECT fg.film_id, list(c.genre_name ORDER BY fg.j) AS genres
          FROM fg JOIN codes c ON c.genre_code = fg.j GROUP BY fg.film_id)
SELECT f.film_id, f.title, coalesce(n.genres, []::VARCHAR[]) AS genres
FROM films f LEFT JOIN named n ON n.film_id = f.film_id
"""

FILM_CATALOGUE_INGEST_SQL = f"""
WITH g AS ({FILM_GENRES_SQL})
SELECT f.film_id, trim(f.title, ' ' || chr(9) || chr(10) || chr(13)) AS title,
       CAST(try_strptime(f.released, '%d-%b-%Y') AS DATE) AS released,
       CAST(try_strptime(f.video_released, '%d-%b-%Y') AS DATE) AS video_released,
       f.url, g.genres
FROM films f JOIN g ON g.film_id = f.film_id
"""
