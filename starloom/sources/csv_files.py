"""Strict parsing of CSV extracts.

Extracts use a bulk loader dialect: one header line, positional fields, no quoting and an empty
field for null. Spark's CSV parser would silently accept values such as ``2021-1-5``, so lines are
read whole and their fields are validated against the declared schema with column expressions.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    size,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructField, StructType

from starloom.functions.columns import row_index_in_partition
from starloom.functions.text import null_if_placeholder
from starloom.schemas import BIGINT, DATE, INT, TEXT, TIMESTAMP
from starloom.sources.files import HadoopFileSystem

# Valid format for each type. The subsequent cast validates numeric ranges and calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    INT: "[+-]?[0-9]+",
    BIGINT: "[+-]?[0-9]+",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + "( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}

REJECTION_COLUMNS = ("line_text", "field_count", "reason", "column_name")


def _parse_field(field: Column, column: StructField) -> Column:
    """Cast a field to its column's declared type, returning null if it is empty or invalid."""
    if column.dataType == TEXT:
        return null_if_placeholder(field, "")
    if column.dataType not in _TYPE_PATTERNS:
        raise ValueError(
            f"CSV extracts cannot hold the {column.dataType.simpleString()} column {column.name}"
        )
    return when(
        field.rlike(rf"\A{_TYPE_PATTERNS[column.dataType]}\z"),
        field.try_cast(column.dataType),
    )


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse batch or streaming data lines, adding the columns of ``schema`` and ``REJECTION_COLUMNS``.

    A trailing carriage return is stripped from ``line_text`` and blank lines are skipped. ``reason``
    is null for valid lines. Otherwise it is ``field_count``, or ``bad_value`` with the first
    invalid column in ``column_name``.
    """
    text = col("line_text")
    fields = {column.name: get("fields", index) for index, column in enumerate(schema)}
    parsed = (
        lines.filter(~text.rlike(r"\A *\r?\z"))
        .withColumn(
            "line_text",
            when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text),
        )
        .withColumn("fields", split("line_text", ","))
        .withColumns(
            {
                column.name: _parse_field(fields[column.name], column)
                for column in schema
            }
        )
    )

    field_count_matches = col("field_count") == len(schema)
    invalid_cols = [
        when(isnull(name) & (field != ""), name) for name, field in fields.items()
    ]
    validation_result = struct(
        size("fields").alias("field_count"),
        coalesce(*invalid_cols).alias("column_name"),
    )
    # The inline generator ensures that validation is evaluated once. With plain columns, a later filter
    # would be pushed down and split the line again for every field.
    validated = parsed.select("*", inline(array(validation_result))).drop("fields")
    return validated.withColumns(
        {
            "reason": when(~field_count_matches, "field_count").when(
                isnotnull("column_name"), "bad_value"
            ),
            "column_name": when(field_count_matches, col("column_name")),
        }
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_text`` and ``source_file`` for each non-header line in a file or directory tree.

    The CSV source can skip a header by position and still split large files. Lines never contain a
    line feed, so using it as the separator and quote keeps them intact. Lines without a printable
    character are skipped.
    """
    options = {
        "header": True,
        "lineSep": "\n",
        "sep": "\n",
        "quote": "\n",
        "recursiveFileLookup": True,
    }
    lines = spark.read.csv(path, schema="line_text string", **options)
    return lines.select("line_text", col("_metadata.file_path").alias("source_file"))


def ingest_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files into typed rows. A malformed line fails the job that reads it."""
    error_message = concat_ws(
        " ",
        lit("Rejected line in"),
        "source_file",
        "reason",
        "column_name",
        "line_text",
    )
    parsed = parse_lines(read_lines(spark, path), schema)
    return parsed.filter(assert_true(isnull("reason"), error_message).isNull()).select(
        *schema.names
    )


def write_extracts(
    lines: DataFrame, schemas: Mapping[str, StructType], output_dir: str
) -> dict[str, str]:
    """Write ``line_text`` as CSV files with headers in one pass, and return the directory of each ``extract_name``.

    Each task writes the lines it reads, so there is no shuffle regardless of input file size.
    Lines from extracts not listed in ``schemas`` are skipped.
    """
    text = col("line_text")
    # A line of tabs or control characters is corrupt, not blank. Prefix a marker so that readers do not skip it.
    is_unprintable = text.rlike(r"\A(?! *\r?\z)[\x00-\x20]+\z")
    marked_text = when(
        is_unprintable, concat(lit("\N{REPLACEMENT CHARACTER}"), text)
    ).otherwise(text)

    def build_row(extract: Column, is_data: bool, line: Column) -> Column:
        return struct(
            extract.alias("extract"), lit(is_data).alias("is_data"), line.alias("line")
        )

    data_row = build_row(col("extract_name"), True, marked_text)
    headers = [
        build_row(lit(name), False, lit(",".join(schema.names)))
        for name, schema in schemas.items()
    ]
    filtered = lines.filter(col("extract_name").isin(*schemas)).withColumn(
        "opens", row_index_in_partition() == 0
    )
    rows = filtered.select(
        inline(when(col("opens"), array(*headers, data_row)).otherwise(array(data_row)))
    )
    writer = (
        rows.sortWithinPartitions("extract", "is_data")
        .drop("is_data")
        .write.partitionBy("extract")
    )
    writer.option("maxRecordsPerFile", 0).text(output_dir, lineSep="\n")

    fs = HadoopFileSystem(lines.sparkSession, output_dir)
    paths = {name: f"{output_dir}/extract={name}" for name in schemas}
    for path in paths.values():
        fs.make_folder(path)
    return paths
