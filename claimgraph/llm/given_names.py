"""Lookup tables for detecting given names in documents and mapping them to surrogates."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    first,
    lead,
    lit,
    lower,
    replace,
    sha2,
    when,
)

from claimgraph.llm.documents import document_key
from claimgraph.llm.personal_data import extract_capitalised_words
from claimgraph.operators.joins import probe_join
from claimgraph.scratch import materialize

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Amanda Anna Ashley Barbara Carmen Catherine Claire Claudia Deborah Elena "
        "Elizabeth Emily Emma Fatima Giulia Hannah Isabel Jane Jennifer Jessica Julia Karen "
        "Kimberly Laura Linda Lisa Lucía Margaret Maria María Marie Mary Melissa Michelle Monika "
        "Nathalie Olivia Patricia Priya Rebecca Sabine Sarah Sophie Stephanie Susan Xiuying Yoko"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward "
        "François George Giovanni Hiroshi Ibrahim Jacques James Jason Javier John José Joseph "
        "Joshua Juan Jürgen Kenneth Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed "
        "Nicolas Paul Peter Philippe Rahul Richard Robert Stefan Steven Thomas Wei William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("Greek", "male"): "Γεώργιος Γιάννης Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
_SCRIPTS = ("Latin", "Cyrillic", "Greek", "Armenian")


def load_default_given_names(spark: SparkSession) -> DataFrame:
    """Return a small built-in ``name`` and ``gender`` table for callers without their own."""
    rows = [
        dict(name=n, gender=gender)
        for (_, gender), names in GIVEN_NAMES.items()
        for n in names
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _normalize_name(col_name: str) -> Column:
    return lower(replace(col_name, lit("İ"), lit("I"))).alias("identity")


def build_name_mapping(names: DataFrame, secret: str) -> DataFrame:
    """Materialize a mapping from each normalized name (``identity``) to its ``surrogate``.

    The surrogate is the next name of the same script and gender, in a cyclic order determined by
    ``secret``. A name listed with several genders is treated as having none, and a name that is the
    only one in its group gets a null surrogate.
    """
    identity = col("identity")
    gender = when(F.min("gender") == F.max("gender"), F.min("gender")).alias("gender")
    distinct_names = (
        names.filter("name IS NOT NULL").groupBy(_normalize_name("name")).agg(gender)
    )
    script = coalesce(
        *(when(identity.rlike(rf"^\p{{Is{name}}}"), name) for name in _SCRIPTS)
    )
    sort_key = sha2(concat(lit(secret), identity), 256)
    window = Window.partitionBy(script, "gender").orderBy(sort_key)
    next_name = coalesce(lead(identity).over(window), first(identity).over(window))
    name_mapping = distinct_names.withColumn("following", next_name)
    return materialize(
        name_mapping.selectExpr("identity", "nullif(following, identity) AS surrogate")
    )


def find_given_names(docs: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Materialize the ``given_names`` of each document that has any, in their original spelling."""
    words = docs.select(document_key(), "text").select(
        "key", explode(extract_capitalised_words(col("text"))).alias("word")
    )
    matches = probe_join(
        words.select("*", _normalize_name("word")),
        name_mapping,
        ["identity"],
        "left_semi",
    )
    return materialize(
        matches.groupBy("key").agg(collect_set("word").alias("given_names"))
    )
