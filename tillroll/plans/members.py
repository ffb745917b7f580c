"""The loyalty club: sign-up forms of the same person brought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import linking
from tillroll.sources import tables

NO_PHONE = "0000000000"


def member_forms_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sign-up form with the first form of its person and how many forms the person has.

    Two forms belong together if their names, without case and spaces, are at most two edits apart
    and they have the same phone or date of birth, and so do forms linked by a chain of such pairs.
    Forms without a name or without both keys stand alone.
    """
    forms = tables.read_table(spark, data_dir, tables.MEMBER_FORMS).select(
        F.col("form_id").alias("id"), F.nullif(F.replace(F.lower("name"), F.lit(" "), F.lit("")), F.lit("")).alias("name"),
        F.nullif("phone", F.lit(NO_PHONE)).alias("phone"), F.col("birth_date").cast("string").alias("born"))
    keyed = forms.select("id", "name", F.explode(F.array(F.concat(F.lit("phone "), "phone"), F.concat(F.lit("born "), "born"))).alias("key"))
    person = forms.select("id").join(linking.groups(linking.similar_names(keyed)), "id", "left") \
        .select(F.col("id").alias("form_id"), F.coalesce("least", "id").alias("person_id"))
    sizes = person.groupBy("person_id").agg(F.count("*").alias("forms"))
    return person.join(sizes, "person_id").select("form_id", "person_id", "forms")
