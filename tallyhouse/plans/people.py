"""People of the principals feed: what they do and whom they work with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import written
from tallyhouse.sources import read_table


def shared_titles(credits: DataFrame, together: int = 500) -> DataFrame:
    """How many titles any two people share: (person_id, partner, shared), both ways round.

    ``credits`` holds each (title_id, person_id) once. The people of a large
    title are dealt into blocks of about ``together``, and every two blocks meet
    under a key of their own, so no title is one task's work.
    """
    blocks = credits.groupBy("title_id").agg(F.ceil(F.count(F.lit(1)) / together).cast("int").alias("blocks"))
    dealt = credits.join(blocks, "title_id").withColumn("own", F.pmod(F.xxhash64("person_id"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    partners = dealt.select("title_id", F.col("person_id").alias("partner"), F.col("own").alias("other"), F.col("other").alias("own"))
    pairs = dealt.join(partners, ["title_id", "own", "other"]).where("person_id != partner")
    return pairs.groupBy("person_id", "partner").agg(F.count(F.lit(1)).alias("shared"))


def person_profiles(principals: DataFrame, together: int = 500) -> DataFrame:
    """Credits, titles, main occupation and closest partner of each person.

    The main occupation is on most of a person's credits, the closest partner
    on most of their titles; of equals, the text that sorts first. All text is
    compared as it stands.
    """
    per_category = principals.groupBy("person_id", "category").agg(F.count(F.lit(1)).alias("n"))
    people = per_category.groupBy("person_id").agg(
        F.sum("n").alias("n_credits"), F.min(F.struct((-F.col("n")).alias("behind"), "category"))["category"].alias("main_occupation"))
    credits = written(principals.select("title_id", "person_id").distinct(), "credits")
    titles = credits.groupBy("person_id").agg(F.count(F.lit(1)).alias("n_titles"))
    closest = shared_titles(credits, together).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_partners"), F.min(F.struct((-F.col("shared")).alias("behind"), "partner")).alias("closest"))
    return people.join(titles, "person_id").join(closest, "person_id", "left").select(
        "person_id", "n_credits", "n_titles", "main_occupation", F.coalesce("n_partners", F.lit(0)).alias("n_partners"),
        F.col("closest.partner").alias("closest_partner"), F.coalesce(-F.col("closest.behind"), F.lit(0)).alias("shared_titles"))


def person_profiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return person_profiles(read_table(spark, source_dir, "principals"))


#: The same result stated in SQL (DuckDB), used by the tests to check the job on whole tables.
PERSON_PROFILES_SQL = """
WITH credits AS (SELECT DISTINCT title_id, person_id FROM principals),
shared AS (SELECT a.person_id, b.person_id AS partner, COUNT(*) AS n FROM credits a JOIN credits b
           ON a.title_id = b.title_id AND a.person_id <> b.person_id GROUP BY ALL),
closest AS (SELECT *, COUNT(*) OVER (PARTITION BY person_id) AS n_partners FROM shared
            QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY n DESC, partner) = 1),
main AS (SELECT person_id, category, SUM(COUNT(*)) OVER (PARTITION BY person_id) AS n_credits FROM principals GROUP BY person_id, category
         QUALIFY ROW_NUMBER() OVER (PARTITION BY person_id ORDER BY COUNT(*) DESC, category) = 1),
titles AS (SELECT person_id, COUNT(*) AS n_titles FROM credits GROUP BY person_id)
SELECT m.person_id, m.n_credits::BIGINT AS n_credits, t.n_titles::BIGINT AS n_titles, m.category AS main_occupation,
       COALESCE(c.n_partners, 0)::BIGINT AS n_partners, c.partner AS closest_partner, COALESCE(c.n, 0)::BIGINT AS shared_titles
FROM main m JOIN titles t ON t.person_id = m.person_id LEFT JOIN closest c ON c.person_id = m.person_id
"""
