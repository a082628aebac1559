"""Lookup table readers: tab-separated territory lists and the JSON object of department names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_remove,
    col,
    concat,
    explode_outer,
    get,
    length,
    lit,
    max_by,
    nullif,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import MapType, StringType, StructType, VariantType

from lullwatch.functions.json_text import parse_document
from lullwatch.sources.folders import (
    EMPTY,
    LOADED,
    MALFORMED,
    decode_text_files,
    read_files,
)

# Maps each output column to its header in a territory list.
LIST_HEADINGS = {"code_commune": "code commune", "nom_commune": "nom commune"}

# A field is either fully enclosed in quotes, or extends to the next tab or line ending.
_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = (
    rf"(?>{_QUOTED_FIELD_PATTERN}(?=\t|\r?\n|\z)|(?:[^\t\r\n]++|\r(?!\n))*+)"
)
_LINE_PATTERN = rf"\G({_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+)(?:\r?\n|\z)"


def read_territory_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the territory list files in `folder` as `file_path` and `file_text`."""
    return decode_text_files(read_files(spark, folder))


def parse_territory_lists(files_df: DataFrame) -> DataFrame:
    """Parse data lines into `file_path`, `code_commune`, `nom_commune` and the file's `verdict`.

    Column order varies between files, which Spark's CSV reader cannot handle because it binds
    columns by position. All values remain strings. A file missing a required header is
    'malformed' and produces a single row of nulls.
    """
    text = regexp_replace("file_text", r"\A\x{FEFF}", "")
    lines = col("lines")
    headers = _fields(get(lines, 0))
    header_positions = [
        array_position(headers, header).cast("int") for header in LIST_HEADINGS.values()
    ]
    has_headers = array_min("places") > 0
    data_lines = when(has_headers, F.slice(lines, 2, size(lines)))
    value_cols = [
        nullif(get("fields", col("places")[i] - 1), lit("")).alias(name)
        for i, name in enumerate(LIST_HEADINGS)
    ]
    parse_status = (
        when(col("line").isNotNull(), LOADED)
        .when(has_headers, EMPTY)
        .otherwise(MALFORMED)
    )
    return (
        files_df.withColumn(
            "lines", array_remove(regexp_extract_all(text, lit(_LINE_PATTERN)), "")
        )
        .withColumn("places", array(*header_positions))
        .select("file_path", "places", explode_outer(data_lines).alias("line"))
        .withColumn("fields", _fields(col("line")))
        .select("file_path", *value_cols, parse_status.alias("verdict"))
    )


def read_departments(spark: SparkSession, path: str) -> DataFrame:
    """Read department names from a JSON file, or from all files in a folder."""
    return parse_departments(decode_text_files(read_files(spark, path)))


def parse_departments(files_df: DataFrame) -> DataFrame:
    """Return one row per `department_code` with its `department_name`.

    Non-string values are ignored. Duplicate codes keep the last entry, by file path then position.
    """
    entries = parse_document(
        col("file_text"), MapType(StringType(), VariantType()), StructType()
    )
    return (
        files_df.select(
            "file_path", posexplode(entries).alias("place", "department_code", "name")
        )
        .filter(schema_of_variant("name") == "STRING")
        .groupBy("department_code")
        .agg(
            max_by(col("name").cast("string"), struct("file_path", "place")).alias(
                "department_name"
            )
        )
    )


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        content = substring(field, 2, length(field) - 2)
        is_quoted = field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)

    fields = regexp_extract_all(
        concat(line, lit("\t")), lit(rf"\G({_FIELD_PATTERN})\t")
    )
    return transform(fields, unquote)
