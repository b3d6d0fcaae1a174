"""Clean animal names, and join animals with their classes and metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.text import empty_to_null, keep_alphanumeric
from tallyworks.operators.skew import join_lookup

_DESCRIPTION_COLUMNS = ("habitat_type", "diet", "conservation_type")


def clean_name(name: Column | str) -> Column:
    """Keep only the ASCII letters and digits in a name, returning null if none remain."""
    return empty_to_null(keep_alphanumeric(name))


def find_name_collisions(animals: DataFrame) -> DataFrame:
    """Find cleaned names (including empty) shared by multiple rows, with distinct spelling and class counts."""
    return (
        animals.filter(F.isnotnull("animalname"))
        .groupBy(keep_alphanumeric("animalname").alias("clean_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.countDistinct("animalname").alias("spellings"),
            F.countDistinct("class_type").alias("classes"),
        )
        .filter(F.col("row_count") > 1)
    )


def build_catalog(
    animals: DataFrame, classes: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return one row per cleaned name and class, with the class name and the animal's latest description.

    `descriptions` holds metadata records repaired using aliases. Joining them never adds or duplicates rows.
    """
    animal_counts = animals.groupBy(
        keep_alphanumeric("animalname").alias("animal_name"),
        F.col("class_type").alias("class_number"),
    ).agg(F.count("*").alias("row_count"))
    latest_descriptions = descriptions.groupBy(
        keep_alphanumeric("animal_name").alias("animal_name")
    ).agg(
        F.count("*").alias("metadata_records"),
        F.max_by(
            F.struct(*_DESCRIPTION_COLUMNS), F.struct("file_id", "record_no")
        ).alias("last"),
    )
    class_names = classes.select(
        "class_number", F.col("class_type").alias("class_name")
    )
    return (
        join_lookup(
            animal_counts.filter(F.col("animal_name") != ""),
            latest_descriptions,
            ["animal_name"],
        )
        .join(class_names, "class_number", "left")
        .fillna({"metadata_records": 0})
        .select(
            "animal_name",
            "class_number",
            "class_name",
            "row_count",
            "metadata_records",
            "last.*",
        )
    )
