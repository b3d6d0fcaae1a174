"""Parse, profile and repair animal metadata, stored as JSON documents that each contain an array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions import json_records
from tallyworks.operators.ordering import explode_numbered

# Names assigned to an object's first three keys when repairing by position.
POSITIONAL_KEYS = ("animal_name", "habitat_type", "conservation_type")

# Maps each canonical key to its known aliases.
KEY_ALIASES = {
    "animal_name": ("animal_name",),
    "habitat_type": ("habitat_type", "habitat", "habitats"),
    "diet": ("diet", "diet_type"),
    "conservation_type": (
        "conservation_type",
        "conservation_status",
        "conservation",
        "status",
    ),
}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Replace `json_text` with parsed `records`, which is null unless the text is a valid JSON array of objects."""
    return documents.withColumn(
        "records", json_records.parse_records(F.col("json_text"))
    ).drop("json_text")


def find_malformed_documents(parsed: DataFrame) -> DataFrame:
    """Return the identifying columns of documents that failed to parse."""
    return parsed.filter(F.isnull("records")).drop("records")


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode documents into one `record` per object, with its position in the file as `record_no`."""
    return explode_numbered(
        parsed.select("file_id", "records"), "records", "record_no", "record"
    )


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per key, with its position in the record as `key_no`."""
    return explode_numbered(records, "record", "key_no", "field").select(
        "file_id",
        "record_no",
        "key_no",
        F.col("field.key").alias("key_name"),
        F.col("field.value").alias("key_value"),
    )


def summarize_key_drift(fields: DataFrame) -> DataFrame:
    """Count records, files and null values for each key name and position."""
    return fields.groupBy("key_name", "key_no").agg(
        F.count("*").alias("records"),
        F.countDistinct("file_id").alias("files"),
        F.count_if(F.isnull("key_value")).alias("null_values"),
    )


def repair_keys(records: DataFrame, strategy: str) -> DataFrame:
    """Rename the keys of each `record` using the "alias" or "position" strategy.

    Also adds a column for each canonical key (null if missing) and `other_keys`, the number of non-canonical keys.
    """
    record = F.col("record")
    if strategy == "alias":
        keys, repaired = list(KEY_ALIASES), json_records.rename_by_alias(
            record, KEY_ALIASES
        )
    elif strategy == "position":
        keys, repaired = list(POSITIONAL_KEYS), json_records.rename_by_position(
            record, POSITIONAL_KEYS
        )
    else:
        raise ValueError(
            f"Keys are repaired by 'alias' or 'position', not {strategy!r}"
        )
    return records.withColumn("record", repaired).select(
        "*",
        *[json_records.get_value(record, key).alias(key) for key in keys],
        F.size(F.array_except(record["key"], F.lit(keys))).alias("other_keys"),
    )


def has_misnamed_leading_key(record: Column) -> Column:
    """Return whether repairing by position would rename any key of the record."""
    leading_keys = F.slice(record["key"], 1, len(POSITIONAL_KEYS))
    return leading_keys != F.slice(
        F.lit(list(POSITIONAL_KEYS)), 1, F.size(leading_keys)
    )
