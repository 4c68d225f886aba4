"""Strict JSON Lines readers with malformed line detection.

A line is *blank* if it contains only spaces and tabs. Any other line is *malformed* unless it is
exactly one valid JSON object. Missing, extra or mistyped fields do not make a line malformed.
Parser limits also apply: a line is malformed if it contains a number with over 1,000 digits or
about 1,000 levels of nesting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdesk.operators.columns import with_column_once
from newsdesk.schemas import JSON_RECORD_SCHEMA
from newsdesk.storage.files import StorageDirectory

RECORD_COLUMNS = ("headline", "category", "date_text")

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line under ``path`` as ``(file_name, json_text, place)``.

    ``path`` is a single delivered file or a directory of them. A large delivery may itself be a
    directory of numbered part files. Sorting by ``place`` gives line order within a delivery,
    and its ``line`` field is consecutive within each ``split``.
    """
    text_df = (
        spark.read.schema("value STRING")
        .options(**_TEXT_OPTIONS)
        .format("text")
        .load(path)
    )
    return text_df.select(
        *_line_columns(StorageDirectory(spark, path)), line_position().alias("place")
    )


def stream_lines(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``(file_name, json_text)`` rows from files as they arrive in ``directory``."""
    reader = (
        spark.readStream.schema("value STRING").options(**_TEXT_OPTIONS).format("text")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(directory).select(
        *_line_columns(StorageDirectory(spark, directory))
    )


def line_position() -> Column:
    """Return a row's sortable position in a file scan. Must be selected directly on the scan."""
    path = F.col("_metadata.file_path")
    split = F.struct(F.length(path).alias("length"), path, "_metadata.file_block_start")
    return F.struct(split.alias("split"), F.monotonically_increasing_id().alias("line"))


def _line_columns(root: StorageDirectory) -> list[Column]:
    delivery_depth = len(root.qualified_path().split("/")) + 1
    file_name = _uri_basename(
        F.substring_index("_metadata.file_path", "/", delivery_depth)
    )
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return [file_name.alias("file_name"), line_without_cr.alias("json_text")]


def _uri_basename(uri: Column) -> Column:
    name = F.substring_index(uri, "/", -1)
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)


def _has_content() -> Column:
    return F.col("json_text").rlike(r"[^ \t]")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Filter out lines that are empty or contain only spaces and tabs."""
    return lines.where(_has_content())


def parse_lines(lines: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Add a ``malformed`` flag and the parsed ``RECORD_COLUMNS`` (null for malformed lines).

    Blank lines are dropped unless ``keep_blank`` is set, in which case their flag is null.
    """
    lines_to_parse = lines if keep_blank else drop_blank_lines(lines)
    return (
        with_column_once(
            lines_to_parse, "_record", _parse_strict_json(F.col("json_text"))
        )
        .withColumn("malformed", F.when(_has_content(), F.col("_record").isNull()))
        .select(*lines.columns, "malformed", *_record_columns())
    )


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read ``RECORD_COLUMNS`` from the files under ``path``, failing on any malformed line."""
    file_name = _uri_basename(F.col("place.split.file_path"))
    error_message = F.format_string(
        "malformed JSON line in %s: %s", file_name, "json_text"
    )
    record = F.coalesce(
        _parse_strict_json(F.col("json_text")), F.raise_error(error_message)
    )
    lines = drop_blank_lines(read_lines(spark, path))
    return with_column_once(lines, "_record", record).select(*_record_columns())


def _record_columns() -> list[Column | str]:
    return [
        "_record.headline",
        "_record.category",
        F.col("_record.date").alias("date_text"),
    ]


def _parse_strict_json(line: Column) -> Column:
    """Parse a line as a single JSON object, returning null if it is malformed.

    Spark's parser stops after the first value and ignores trailing content. To detect that
    content, the line is wrapped in an array and must be followed directly by a sentinel element
    containing the line's hash.
    """
    line_hash = F.xxhash64(line).cast("string")
    wrapped = F.concat(
        F.lit('{"items":['), line, F.lit(',{"date":"'), line_hash, F.lit('"}]}')
    )
    schema = f"items ARRAY<STRUCT<{JSON_RECORD_SCHEMA}>>, error STRING"

    def extract_record(parsed: Column) -> Column:
        is_valid = parsed["error"].isNull() & (
            F.get(parsed["items"], 1)["date"] == line_hash
        )
        return F.when(is_valid, F.get(parsed["items"], 0))

    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), extract_record
    )[0]
