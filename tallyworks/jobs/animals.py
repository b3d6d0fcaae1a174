"""Clean the CSV files and JSON metadata of the animal dataset. Input files are never modified."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.text import keep_alphanumeric
from tallyworks.jobs.result import JobResult, finish_job
from tallyworks.operators import animals, metadata
from tallyworks.operators.skew import repartition_if_small
from tallyworks.sources import files, tables
from tallyworks.sources.csv_files import CsvLayout, read_cells, read_csv, write_csv
from tallyworks.sources.generated import from_parallel_lists
from tallyworks.sources.json_files import read_json_documents, write_json_records
from tallyworks.workspace import materialize, run_concurrently

ANIMAL_CSV_LAYOUT = CsvLayout(tables.SCHEMAS["animals"], required=("animalname",))


def _write_cleaned_names(
    spark: SparkSession, animals_path: str, output_path: str
) -> DataFrame:
    """Write the rows with cleaned names and return the raw rows. Headers and other columns are unchanged."""
    headers, cells_df = read_cells(spark, animals_path)
    raw_df = cells_df.toDF(*ANIMAL_CSV_LAYOUT.column_names(headers, animals_path))
    write_csv(
        raw_df.withColumn("animalname", animals.clean_name("animalname")).toDF(
            *headers
        ),
        output_path,
    )
    return raw_df


def clean_animal_names(
    spark: SparkSession, animals_path: str, output_path: str
) -> JobResult:
    """Write a copy of the animal CSV files, keeping only ASCII letters and digits in the animal names."""
    files.require_disjoint_paths(spark, output_path, animals_path)
    _write_cleaned_names(spark, animals_path, output_path)
    return finish_job(
        "clean_animal_names", read_csv(spark, output_path, ANIMAL_CSV_LAYOUT)
    )


def _load_metadata(spark: SparkSession, metadata_path: str) -> DataFrame:
    return materialize(
        metadata.parse_documents(
            repartition_if_small(read_json_documents(spark, metadata_path))
        )
    )


def _quarantine_bad_files(parsed: DataFrame, output_dir: str) -> int:
    return tables.write_table(
        metadata.find_malformed_documents(parsed), f"{output_dir}/bad_files"
    ).count()


def scan_metadata(
    spark: SparkSession, metadata_path: str, output_dir: str
) -> JobResult:
    """List every metadata key and value in order, and quarantine malformed files."""
    files.require_disjoint_paths(spark, output_dir, metadata_path)
    parsed = _load_metadata(spark, metadata_path)
    fields_df = metadata.explode_fields(metadata.explode_records(parsed))
    return finish_job(
        "scan_metadata", fields_df, bad_files=_quarantine_bad_files(parsed, output_dir)
    )


def _write_repaired(parsed: DataFrame, output_dir: str, by: str) -> JobResult:
    repaired_df = metadata.repair_keys(metadata.explode_records(parsed), by)
    _, bad_file_count = run_concurrently(
        parsed.sparkSession,
        partial(
            write_json_records, repaired_df, F.col("record"), f"{output_dir}/metadata"
        ),
        partial(_quarantine_bad_files, parsed, output_dir),
    )
    return finish_job(
        "repair_metadata", repaired_df.drop("record"), bad_files=bad_file_count
    )


def repair_metadata(
    spark: SparkSession, metadata_path: str, output_dir: str, by: str = "alias"
) -> JobResult:
    """Write the metadata records as JSON Lines with canonical keys, and quarantine malformed files."""
    files.require_disjoint_paths(spark, output_dir, metadata_path)
    return _write_repaired(_load_metadata(spark, metadata_path), output_dir, by)


def clean_animal_sources(
    spark: SparkSession,
    animals_path: str,
    classes_path: str,
    metadata_path: str,
    output_dir: str,
) -> JobResult:
    """Clean the animal names, repair the metadata keys by position, write both, and report change counts per source."""
    files.require_disjoint_paths(
        spark, output_dir, animals_path, classes_path, metadata_path
    )

    def clean_animals() -> tuple[int, int, int]:
        raw_df = _write_cleaned_names(spark, animals_path, f"{output_dir}/animals")
        is_changed = keep_alphanumeric("animalname") != F.col("animalname")
        return *raw_df.agg(F.count("*"), F.count_if(is_changed)).first(), 0

    def count_classes() -> tuple[int, int, int]:
        return read_cells(spark, classes_path)[1].count(), 0, 0

    def repair_records() -> tuple[int, int, int]:
        parsed = _load_metadata(spark, metadata_path)
        bad_file_count = _write_repaired(parsed, output_dir, "position").report[
            "bad_files"
        ]
        is_changed = metadata.has_misnamed_leading_key(F.col("record"))
        return (
            *metadata.explode_records(parsed)
            .agg(F.count("*"), F.count_if(is_changed))
            .first(),
            bad_file_count,
        )

    counts = zip(*run_concurrently(spark, clean_animals, count_classes, repair_records))
    summary = dict(
        zip(("records", "changed", "bad_files"), counts),
        source=("animals", "classes", "metadata"),
    )
    summary_df = from_parallel_lists(
        spark,
        summary,
        "source string, records bigint, changed bigint, bad_files bigint",
    )
    return finish_job("clean_animal_sources", summary_df, **summary)
