"""List files as a DataFrame so that Spark can filter, join and count them."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from claimgraph import files
from claimgraph.sources.tables import empty_table

_SCHEMA = "path string, name string"


def list_files(
    spark: SparkSession, folder: str, pattern: str, nested: bool = False
) -> DataFrame:
    """Return the ``path`` and ``name`` of the files directly in ``folder`` that match a glob.

    With ``nested``, matching subfolders are listed recursively. The result is empty if ``folder``
    does not exist. As with all Spark readers, empty files are skipped.
    """
    # Return early for an empty folder, since Spark logs an error when a glob matches nothing.
    if not files.has_entries(spark, f"{folder}/"):
        return empty_table(spark, _SCHEMA)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    try:
        files_df = reader.load(f"{files.literal(folder)}/{pattern}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return empty_table(spark, _SCHEMA)
    listing_df = files_df.select("path", substring_index("path", "/", -1).alias("name"))
    folder_prefix = f"{files.qualify_path(spark, folder).rstrip('/')}/"
    return (
        listing_df
        if nested
        else listing_df.filter(col("path") == concat(lit(folder_prefix), "name"))
    )
