"""Read and write CSV in a single dialect: UTF-8, doubled quotes, preserved whitespace, and empty fields for nulls.

Quoted fields may contain line breaks, so Spark cannot split a file across tasks. Large datasets should be supplied as
many files; `write_csv` caps the rows per output file. If the input has no multiline fields, pass
`CsvOptions(split_files=True)` or set `spark.tallyworks.splitCsvFiles` to read a large file in parallel.
"""

import csv
import itertools
import logging
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tallyworks.functions.numbers import parse_integer
from tallyworks.functions.text import WHITE_SPACE, quoted
from tallyworks.operators.profiling import infer_storage_types
from tallyworks.operators.skew import repartition_if_small
from tallyworks.sources import files, tables
from tallyworks.sources.generated import create_empty_table
from tallyworks.workspace import run_concurrently, scratch_folder

ROWS_PER_FILE = 2_000_000
# Spark packs files into tasks by count and on-disk size, so large compressed files would give a task too many rows.
ROWS_PER_COMPRESSED_FILE = 100_000
SPLIT_FILES_SETTING = "spark.tallyworks.splitCsvFiles"

# Common null tokens written by spreadsheets, databases and statistics tools.
MISSING_VALUE_MARKERS = tuple(
    "NA,N/A,n/a,<NA>,#NA,#N/A,#N/A N/A,NULL,null,None,NaN,nan,-NaN,-nan,1.#IND,-1.#IND,1.#QNAN,-1.#QNAN".split(
        ","
    )
)

log = logging.getLogger(__name__)

_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_MAX_FIRST_RECORD_LENGTH = 2**24
_LARGE_FILE_BYTES = 2**30
_SIGNED_NAN = r"(?i)\A[+-]nan\z"
# A signed NaN is the only value that is inferred as numeric but cannot be cast.
_UNCHECKED_CASTS = {
    LongType(): "bigint({0})",
    DoubleType(): "nvl(try_cast({0} AS double), nvl2({0}, double('nan'), NULL))",
}
_MAX_ERROR_SNIPPET_CHARS = 200
_UNQUOTED_EMPTY = "\uffff"
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"|[^,]*+)'


@dataclass(frozen=True)
class CsvLayout:
    """The expected schema, required columns and header aliases of a CSV source.

    Headers are trimmed, lowercased and mapped through `aliases`; `schema` then gives the type of each known column.
    With `keeps_empty_text`, a quoted empty field is read as an empty string instead of null.
    """

    schema: str
    required: Sequence[str] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)
    keeps_empty_text: bool = False

    def column_names(self, headers: Sequence[str], path: str) -> list[str]:
        """Map headers to column names. Raises on duplicate names or missing required columns."""
        normalized = [
            header.strip(WHITE_SPACE).lower() for header in _fill_blank_headers(headers)
        ]
        names = [self.aliases.get(name, name) for name in normalized]
        if duplicates := [name for name, count in Counter(names).items() if count > 1]:
            raise ValueError(
                f"{path}: several headers stand for {duplicates}; the headers are {list(headers)}"
            )
        if missing := [name for name in self.required if name not in names]:
            raise ValueError(
                f"{path}: required columns {missing} are missing; the headers are {list(headers)}"
            )
        return names


@dataclass(frozen=True)
class CsvOptions:
    """Options for parsing CSV input.

    `null_tokens` are exact field values to read as null. `split_files` assumes that no field contains a line break.
    `short_rows` allows missing trailing fields, which spreadsheets omit when they are empty.
    """

    null_tokens: tuple[str, ...] = ()
    split_files: bool = False
    short_rows: bool = False


def deduplicate_headers(
    headers: Sequence[str], case_sensitive: bool = False
) -> list[str]:
    """Return a unique column name for each header. Empty headers are named by position, e.g. "Unnamed: 0".

    Duplicates get the suffixes ".1", ".2" and so on, skipping names already in the header row. Unless `case_sensitive`
    is set, headers that differ only in case count as duplicates, since a table cannot contain both.
    """
    normalize = str if case_sensitive else str.lower
    names = _fill_blank_headers(headers)
    reserved, seen = set(map(normalize, names)), set()
    for index in sorted(range(len(names)), key=lambda index: not headers[index]):
        if normalize(names[index]) in seen:
            candidates = (f"{names[index]}.{suffix}" for suffix in itertools.count(1))
            names[index] = next(
                name
                for name in candidates
                if normalize(name) not in reserved and normalize(name) not in seen
            )
        seen.add(normalize(names[index]))
    return names


def _fill_blank_headers(headers: Sequence[str]) -> list[str]:
    return [header or f"Unnamed: {index}" for index, header in enumerate(headers)]


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    options: CsvOptions = CsvOptions(),
) -> DataFrame:
    """Read CSV files, matching columns by header and casting them to the layout's types. Unknown columns stay strings.

    Integers may be formatted as floats ("1998.0"). The job fails on a value that cannot be cast, a row with the wrong
    field count, or a file whose headers differ from the first file's. Empty fields are read as null.
    """
    headers, raw_df = read_cells(spark, path, options, layout.keeps_empty_text)
    names = layout.column_names(headers, path)
    types = {
        column.name: column.dataType for column in StructType.fromDDL(layout.schema)
    }
    return raw_df.toDF(*names).select(
        [
            _cast_or_raise(name, types.get(name, StringType())).alias(name)
            for name in names
        ]
    )


def read_inferred_csv(
    spark: SparkSession, path: str, options: CsvOptions = CsvOptions()
) -> DataFrame:
    """Read CSV files without a layout, using `deduplicate_headers` for names and `infer_storage_types` on all rows."""
    headers, raw_df = read_cells(spark, path, options)
    names = deduplicate_headers(
        headers, spark.conf.get("spark.sql.caseSensitive").lower() == "true"
    )
    return _cast_to_inferred_types(raw_df, raw_df.columns).toDF(*names)


def read_optional_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    options: CsvOptions = CsvOptions(),
    extras_col: str | None = None,
) -> DataFrame:
    """Read an optional CSV file and conform it to the layout's schema.

    A missing or empty file yields no rows, and missing optional columns are filled with nulls. If `extras_col` is
    given, any extra columns are cast to their inferred types and returned in a struct column of that name.
    """
    empty_df = create_empty_table(spark, layout.schema)
    try:
        df = empty_df.unionByName(
            read_csv(spark, path, layout, options), allowMissingColumns=True
        )
    except (FileNotFoundError, EOFError) as exc:
        log.warning("%s; going on without it", exc)
        return empty_df
    if extras_col and (extra_names := df.columns[len(empty_df.columns) :]):
        return _cast_to_inferred_types(df, extra_names).select(
            *empty_df.columns, F.struct(*map(quoted, extra_names)).alias(extras_col)
        )
    return df.select(empty_df.columns)


def _cast_to_inferred_types(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the columns in `names`. Inference checks every value, so unchecked casts suffice and scale to wide tables."""
    types = dict(zip(names, infer_storage_types(df.select(*map(quoted, names)))))
    positional_types = {
        f"_c{index}": types.get(name) for index, name in enumerate(df.columns)
    }
    casts = [
        _UNCHECKED_CASTS.get(data_type, "{0}").format(column)
        for column, data_type in positional_types.items()
    ]
    return df.toDF(*positional_types).selectExpr(*casts).toDF(*df.columns)


def _cast_or_raise(name: str, data_type: DataType) -> Column:
    text = F.col(quoted(name))
    if isinstance(data_type, StringType):
        return text
    value = (
        parse_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else text.try_cast(data_type)
    )
    if isinstance(data_type, DoubleType):
        value = F.coalesce(value, F.when(text.rlike(_SIGNED_NAN), float("nan")))
    error_message = F.concat(
        F.lit(f"Column '{name}' holds a value that is no {data_type.simpleString()}: "),
        text,
    )
    return F.when(text != "", F.coalesce(value, F.raise_error(error_message)))


def read_cells(
    spark: SparkSession,
    path: str,
    options: CsvOptions = CsvOptions(),
    keep_empty_text: bool = False,
) -> tuple[list[str], DataFrame]:
    """Return the raw headers and a DataFrame of the data rows, with string columns named by position.

    Rows with more fields than the header fail the job. Rows with fewer also fail unless `options.short_rows` is set.
    """
    headers, line_sep = _read_first_record(spark, path)
    positional_names = [f"_c{index}" for index in range(len(headers))]
    # Spark validates each file's headers against the schema, which only works if they are unique and non-empty.
    has_valid_headers = deduplicate_headers(headers) == headers
    if not has_valid_headers:
        _require_matching_headers(spark, path)
    *names, corrupt_col = deduplicate_headers(
        [*(headers if has_valid_headers else positional_names), "_other_width"]
    )
    df = _build_reader(
        spark,
        _build_string_schema([*names, corrupt_col] if options.short_rows else names),
        line_sep,
    ).csv(
        path,
        header=True,
        enforceSchema=not has_valid_headers,
        mode="PERMISSIVE" if options.short_rows else "FAILFAST",
        columnNameOfCorruptRecord=corrupt_col,
        multiLine=_should_read_whole_files(spark, path, options),
        nullValue=_UNQUOTED_EMPTY if keep_empty_text else "",
    )
    df = (
        _fail_on_extra_fields(df.toDF(*positional_names, "ragged"), path)
        if options.short_rows
        else df.toDF(*positional_names)
    )
    return headers, (
        _replace_null_tokens(df, options.null_tokens) if options.null_tokens else df
    )


def _replace_null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace `tokens` with null using a set lookup. `replace` would compare each token at every use of a column."""
    literals = [F.lit(token) for token in tokens]
    return df.select(
        [
            F.when(~F.col(name).isin(literals), F.col(name)).alias(name)
            for name in df.columns
        ]
    )


def _fail_on_extra_fields(df: DataFrame, path: str) -> DataFrame:
    """Fail on rows with too many fields. The last column holds the raw record when its field count is wrong."""
    *data_cols, corrupt_record = map(F.col, df.columns)
    field_count = F.regexp_count(
        F.concat(F.lit(","), corrupt_record), F.lit(_FIELD_AFTER_COMMA)
    )
    is_valid = corrupt_record.isNull() | (
        data_cols[-1].isNull() & (field_count <= len(data_cols))
    )
    error_prefix = F.lit(
        f"{path}: a row has more fields than the {len(data_cols)} of the header: "
    )
    assertion = F.assert_true(
        is_valid,
        F.concat(error_prefix, F.left(corrupt_record, F.lit(_MAX_ERROR_SNIPPET_CHARS))),
    )
    return df.filter(assertion.isNull()).select(data_cols)


def _require_matching_headers(spark: SparkSession, path: str) -> None:
    """Raise unless all files have the same header line, ignoring quotes. Lines are hashed, not parsed."""
    lines = spark.read.text(path).filter(
        "_metadata.file_block_start = 0 AND value != ''"
    )
    line_hash = F.xxhash64(F.replace("value", F.lit('"'))).alias("line")
    numbered_lines = lines.select(
        "_metadata.file_path",
        line_hash,
        F.monotonically_increasing_id().alias("line_no"),
    )
    header_hashes = numbered_lines.groupBy("file_path").agg(
        F.min_by("line", "line_no").alias("line")
    )
    if (
        len(
            header_variants := header_hashes.groupBy("line")
            .agg(F.min("file_path"))
            .head(2)
        )
        > 1
    ):
        raise ValueError(
            f"{path}: {header_variants[0][1]} and {header_variants[1][1]} have different headers"
        )


def _should_read_whole_files(
    spark: SparkSession, path: str, options: CsvOptions
) -> bool:
    multiline = (
        not options.split_files
        and spark.conf.get(SPLIT_FILES_SETTING, "false").lower() != "true"
    )
    if multiline and files.mean_file_bytes(spark, path) > _LARGE_FILE_BYTES:
        log.warning(
            "%s: one task reads each large file. If no cell has a line break, ask for split_files",
            path,
        )
    return multiline


def read_text_records(
    spark: SparkSession, path: str, split_files: bool = False
) -> DataFrame:
    """Read each record, including header rows, into a `fields` string array. Field counts may vary."""
    first_record, line_sep = _read_first_record(spark, path)
    names = [f"_c{index}" for index in range(len(first_record))]
    multiline = _should_read_whole_files(
        spark, path, CsvOptions(split_files=split_files)
    )
    df = _build_reader(
        spark, _build_string_schema([*names, "_other_width"]), line_sep
    ).csv(path, columnNameOfCorruptRecord="_other_width", multiLine=multiline)
    parsed_fields = F.array([F.coalesce(name, F.lit("")) for name in names])
    return df.select(
        F.coalesce(_split_record(F.col("_other_width")), parsed_fields).alias("fields")
    )


def _split_record(record: Column) -> Column:
    def unquote(raw: Column) -> Column:
        unescaped = F.replace(
            F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw.startswith('"'), unescaped).otherwise(raw)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA)),
        unquote,
    )


def _read_first_record(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the first record and its line separator. Spark's auto-detection would rewrite line breaks inside quotes."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"No CSV input at {path}")
    for line_limit in (16**exponent for exponent in itertools.count(1)):
        lines = [
            row.value + "\n"
            for row in spark.read.text(path, lineSep="\n").head(line_limit)
        ]
        num_chars = sum(map(len, lines))
        csv.field_size_limit(max(csv.field_size_limit(), num_chars))
        reader = csv.reader(lines)
        record = next(filter(None, reader), None)
        if record and reader.line_num < line_limit:
            return record, (
                "\r\n" if lines[reader.line_num - 1].endswith("\r\n") else "\n"
            )
        if len(lines) < line_limit:
            raise EOFError(f"The CSV input at {path} is empty")
        if num_chars > _MAX_FIRST_RECORD_LENGTH:
            raise ValueError(
                f"{path}: no record ends in the first {num_chars} characters; a quote may be left open"
            )


def _build_string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _build_reader(
    spark: SparkSession, schema: StructType, line_sep: str = "\n"
) -> DataFrameReader:
    return spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, lineSep=line_sep
    )


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = True,
    keep_empty_text: bool = False,
    compressed: bool = False,
) -> DataFrame:
    """Write a directory of CSV files, overwriting any previous output, and return a DataFrame that reads it back.

    `keep_empty_text` quotes empty strings to distinguish them from null. `compressed` enables gzip.
    """
    files.require_replaceable(df.sparkSession, path)
    df.write.options(
        **_DIALECT,
        header=header,
        lineSep="\n",
        emptyValue='""' if keep_empty_text else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_COMPRESSED_FILE if compressed else ROWS_PER_FILE,
    ).csv(path, mode="overwrite", compression="gzip" if compressed else None)
    return _build_reader(df.sparkSession, df.schema).csv(
        files.escape_glob(path), header=header
    )


def export_tables(
    spark: SparkSession, data_dir: str, folder: str, *names: str
) -> list[str]:
    """Export all rows of the named tables in `data_dir` to gzipped CSV under `folder` and return the output paths."""

    def export(name: str) -> str:
        write_csv(
            repartition_if_small(tables.load(spark, data_dir, name)),
            f"{folder}/{name}",
            compressed=True,
        )
        return f"{folder}/{name}"

    return run_concurrently(spark, *[partial(export, name) for name in names])


@contextmanager
def csv_copies(spark: SparkSession, data_dir: str, *names: str) -> Iterator[list[str]]:
    """Yield the paths of temporary CSV exports, so jobs that read CSV can run on the tables in `data_dir`."""
    with scratch_folder(spark, "csv-copies") as folder:
        yield export_tables(spark, data_dir, folder, *names)
