"""Queries over the animals, their classes and their JSON metadata."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import animals as animal_jobs
from tallyworks.operators import animals, metadata
from tallyworks.operators.skew import repartition_if_small
from tallyworks.sources.csv_files import csv_copies
from tallyworks.sources.tables import load, table_path, write_table
from tallyworks.workspace import new_run_folder


def _load_metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata.explode_records(
        metadata.parse_documents(
            repartition_if_small(load(spark, data_dir, "animal_metadata"))
        )
    )


def animal_sources_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleanup job on the metadata and CSV copies of the tables, and report records and changes per source."""
    metadata_path = table_path(data_dir, "animal_metadata")
    with csv_copies(spark, data_dir, "animals", "animal_classes") as inputs:
        return animal_jobs.clean_animal_sources(
            spark, *inputs, metadata_path, new_run_folder(spark, "animal-sources")
        ).table


def animal_csv_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a CSV copy of the animals table with alphanumeric-only names, and read the result back."""
    with csv_copies(spark, data_dir, "animals") as inputs:
        return animal_jobs.clean_animal_names(
            spark, *inputs, new_run_folder(spark, "animal-names")
        ).table


def metadata_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metadata key-value pair with its record position and key position."""
    metadata_path = table_path(data_dir, "animal_metadata")
    return animal_jobs.scan_metadata(
        spark, metadata_path, new_run_folder(spark, "metadata")
    ).table


def metadata_keys_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata records with their first three values mapped to name, habitat and conservation status."""
    metadata_path = table_path(data_dir, "animal_metadata")
    return animal_jobs.repair_metadata(
        spark, metadata_path, new_run_folder(spark, "metadata"), "position"
    ).table


def metadata_keys_by_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata records with known key aliases mapped to their canonical keys."""
    metadata_path = table_path(data_dir, "animal_metadata")
    return animal_jobs.repair_metadata(
        spark, metadata_path, new_run_folder(spark, "metadata"), "alias"
    ).table


def metadata_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and files for each metadata key and position."""
    return metadata.summarize_key_drift(
        metadata.explode_fields(_load_metadata_records(spark, data_dir))
    )


def animal_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names shared by multiple animal rows after cleaning."""
    return animals.find_name_collisions(load(spark, data_dir, "animals"))


def animal_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a catalog of the cleaned animals with class name, habitat, diet and conservation status."""
    descriptions = metadata.repair_keys(
        _load_metadata_records(spark, data_dir), "alias"
    )
    catalog = animals.build_catalog(
        load(spark, data_dir, "animals"),
        load(spark, data_dir, "animal_classes"),
        descriptions,
    )
    return write_table(catalog, new_run_folder(spark, "catalog"))
