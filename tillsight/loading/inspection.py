"""Pre-load checks on a delivery: schema drift, key uniqueness and dispute dates."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from tillsight.functions.csv_text import field_at, parse_field, split_fields
from tillsight.functions.flags import first_matching_label, lookup
from tillsight.model import DATE, ENTITIES, TIMESTAMP
from tillsight.operators.joins import join_lookups
from tillsight.operators.reshape import create_literal_df
from tillsight.sources.scratch import materialize
from tillsight.sources.sinks import write_table

log = logging.getLogger(__name__)

# Accepted names for the date column in dispute files, in order of preference.
DISPUTE_DATE_COLUMNS = ("dispute_created_at", "dispute_timestamp", "dispute_date")


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its table's expected columns.

    The loader maps columns by position, so a file with swapped columns could load without errors.
    """
    line_counts = lines.groupBy("file_name").agg((count("*") - 1).alias("data_lines"))
    expected_columns = lookup(
        "entity", {entity: table.columns for entity, table in ENTITIES.items()}
    )
    actual_columns = transform(
        split("line_text", ","),
        lambda name: regexp_replace(name, r'(?s)\A"(.*)"\z', "$1"),
    )
    headers = lines.filter(
        (col("line_number") == 1) & col("entity").isin(*ENTITIES)
    ).select(
        "file_name",
        "entity",
        actual_columns.alias("names"),
        expected_columns.alias("required"),
    )

    def array_difference(source: str, exclude: str) -> Column:
        return F.filter(source, lambda name: ~array_contains(exclude, name))

    return headers.join(line_counts, "file_name").select(
        "file_name",
        "entity",
        size("names").alias("column_count"),
        array_difference("required", exclude="names").alias("missing_columns"),
        array_difference("names", exclude="required").alias("unexpected_columns"),
        (col("names") == col("required")).alias("layout_matches"),
        "data_lines",
    )


def check_unique_keys(lines: DataFrame) -> DataFrame:
    """Count missing and duplicate values of each unique key, including in malformed lines."""
    key_positions = [
        (entity, key, table.columns.index(key) + 1)
        for entity, table in ENTITIES.items()
        for key in table.unique
    ]
    checks = create_literal_df(
        lines.sparkSession, ["entity", "key_column", "position"], key_positions
    )
    key = expr("""replace(split_part(line_text, ',', position), '"', '')""")
    has_key = col("key") != ""
    occurrences = col("count")
    key_stats = (
        lines.filter("line_number <> 1")
        .join(broadcast(checks), "entity")
        .groupBy("entity", "key_column", key.alias("key"))
        .count()
        .groupBy("entity", "key_column")
        .agg(
            F.sum(occurrences).alias("line_count"),
            F.sum(when(~has_key, occurrences)).alias("missing_keys"),
            count_if(has_key).alias("distinct_keys"),
            count_if(has_key & (occurrences > 1)).alias("repeated_keys"),
            F.sum(when(has_key, occurrences - 1)).alias("surplus_lines"),
        )
    )
    return (
        checks.drop("position")
        .join(key_stats, ["entity", "key_column"], "left")
        .fillna(0)
        .withColumn("is_unique", col("surplus_lines") == 0)
    )


def dispute_layouts(lines: DataFrame) -> DataFrame:
    """Return each dispute file's header fields and ``date_column`` (null if it has none)."""
    header = F.max(when(col("line_number") == 1, col("line_text")))
    in_header = {name: array_contains("header", name) for name in DISPUTE_DATE_COLUMNS}
    return (
        lines.filter("entity = 'disputes'")
        .groupBy("file_name")
        .agg(split_fields(header).alias("header"))
        .withColumn("date_column", first_matching_label(in_header))
    )


def normalise_dispute_dates(lines: DataFrame, target: str) -> DataFrame:
    """Parse each dispute's date into ``dispute_created_at``, regardless of the source column name.

    Files without a date column produce no rows and are listed in ``file_errors`` under ``target``.
    """
    layouts = materialize(dispute_layouts(lines), "dispute-layouts")
    message = f"the header has none of the columns {', '.join(DISPUTE_DATE_COLUMNS)}"
    files_without_date = layouts.filter("date_column IS NULL")
    errors = files_without_date.select("file_name", lit(message).alias("error"))
    error_count = write_table(errors, f"{target}/file_errors").count()
    if error_count:
        log.error(
            "%d dispute files have no date column; see %s/file_errors",
            error_count,
            target,
        )

    date_text = field_at("fields", expr("int(array_position(header, date_column)) - 1"))
    created_at = coalesce(
        parse_field(date_text, TIMESTAMP), parse_field(date_text, DATE).cast(TIMESTAMP)
    )
    data_lines = lines.filter("entity = 'disputes' AND line_number <> 1")
    layout_lookup = {"file_name": layouts.filter("date_column IS NOT NULL")}
    return (
        join_lookups(data_lines, layout_lookup, "inner", spread_by="line_id")
        .withColumn("fields", split_fields(col("line_text")))
        .filter(array_size("fields") == array_size("header"))
        .select(
            "line_id",
            "file_name",
            nullif(field_at("fields", 0), lit("")).alias("dispute_id"),
            "date_column",
            created_at.alias("dispute_created_at"),
        )
    )
