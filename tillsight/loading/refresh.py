"""Load a delivery of CSV files into the warehouse tables.

The loader enforces database-style constraints: types, lengths, NOT NULL, foreign keys and unique
keys. It does not trim or repair values, and it leaves business rules to the quality checks. Every
line is either loaded or quarantined, so a bad line never fails the load.

Deduplication and foreign key checks use only keys and line ids. Full lines are joined only on
their unique id, so a high-volume merchant or a heavily duplicated id cannot skew those joins.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    zip_with,
)

from tillsight.functions.csv_text import (
    field_at,
    parse_field,
    split_fields,
    unescape_quotes,
)
from tillsight.functions.flags import any_of, first_matching_label
from tillsight.model import CSV_LINES, ENTITIES, Table
from tillsight.operators.joins import with_match_flags
from tillsight.operators.keys import earliest_per_key
from tillsight.operators.reshape import union_with_label
from tillsight.session import run_concurrently
from tillsight.sources.editions import Edition, Layout
from tillsight.sources.scratch import materialize, scratch_scope
from tillsight.sources.tables import BASELINE_LAYOUT, LAYOUTS, with_tables

# Entities in dependency order. Those within a step can be loaded concurrently.
LOAD_STEPS = (("merchants", "customers"), ("payments",), ("disputes",))


class LoadResult(NamedTuple):
    """The loaded rows and quarantined lines for one entity."""

    rows: DataFrame
    quarantine: DataFrame


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse each line into its id, typed columns and a rejection ``reason`` if it is malformed."""
    raw_fields = {
        name: field_at("fields", index) for index, name in enumerate(table.columns)
    }
    lengths = table.max_lengths
    values = {
        name: (
            raw_fields[name]
            if name in lengths
            else parse_field(raw_fields[name], dtype)
        )
        for name, dtype in table.types.items()
    }
    parse_errors = [
        isnull(name) & (raw_fields[name] != "")
        for name in raw_fields
        if name not in lengths
    ]
    empty_count = len(raw_fields) - array_size(array_remove("fields", ""))
    optional_empty_count = sum(
        (raw_fields[name] == "").cast("int") for name in table.optional
    )
    # Check lengths as an array: per-column checks generate a method too large for the JVM to compile.
    limits = lit([lengths.get(name) for name in table.columns])
    too_long = zip_with(
        "fields", limits, lambda field, limit: length(unescape_quotes(field)) > limit
    )
    violations = {
        "field_count": ~array_size("fields").eqNullSafe(len(raw_fields)),
        "missing_value": empty_count > optional_empty_count,
        "too_long": array_contains(too_long, True),
        "bad_value": any_of(parse_errors),
    }
    tokenized = lines.select("line_id", split_fields(col("line_text")).alias("fields"))
    return (
        tokenized.withColumns(values)
        .withColumn("reason", first_matching_label(violations))
        .drop("fields")
    )


def find_rejected_lines(
    parsed: DataFrame, table: Table, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the id and rejection reason of each malformed, orphaned or duplicate line.

    Only otherwise valid lines are deduplicated. ``parents`` maps each foreign key column to the
    loaded table that it references.
    """
    orphan_reasons = [when(~col(f"known_{key}"), "unknown_parent") for key in parents]
    checked = with_match_flags(parsed, parents, spread_by="line_id").select(
        "line_id", *table.unique, coalesce("reason", *orphan_reasons).alias("reason")
    )
    if parents:
        checked = materialize(checked, "linked-lines")

    valid = checked.filter("reason IS NULL")
    for key in table.unique:
        valid = earliest_per_key(valid, key, "line_id")
    rejected = checked.select("line_id", "reason").join(valid, "line_id", "left_anti")
    return rejected.fillna({"reason": "duplicate_key"})


@scratch_scope()
def refresh(
    lines: DataFrame, target: str, entities: Sequence[str] = tuple(ENTITIES)
) -> dict[str, LoadResult]:
    """Fully refresh the tables of ``entities`` and their ancestors in the ``target`` directory.

    Each line is parsed once. All tables and quarantines are published atomically at the end, so
    an interrupted load changes nothing. Earlier upserts into these tables are discarded.
    """
    spark = lines.sparkSession
    lines_by_entity = {
        entity: lines.filter((col("entity") == entity) & (col("line_number") != 1))
        for entity in with_ancestors(entities)
    }
    draft = Edition.current(spark, target).without(BASELINE_LAYOUT.name)

    def parse_entity(entity: str) -> DataFrame:
        return materialize(
            parse_lines(lines_by_entity[entity], ENTITIES[entity]), f"parsed-{entity}"
        )

    parsed, valid, rejected = (
        run_concurrently(spark, parse_entity, lines_by_entity),
        {},
        {},
    )

    def find_rejects(entity: str) -> DataFrame:
        parents = {ENTITIES[name].key: valid[name] for name in _parent_entities(entity)}
        return materialize(
            find_rejected_lines(parsed[entity], ENTITIES[entity], parents), "rejected"
        )

    for step in LOAD_STEPS:
        rejected |= run_concurrently(
            spark, find_rejects, [name for name in step if name in lines_by_entity]
        )
        valid = {
            name: parsed[name].join(ids, "line_id", "anti")
            for name, ids in rejected.items()
        }

    outputs = {}
    for entity, entity_lines in lines_by_entity.items():
        table = ENTITIES[entity]
        quarantined = entity_lines.join(rejected[entity], "line_id")
        outputs[LAYOUTS[table]] = valid[entity].select(*table.columns)
        outputs[Layout(f"quarantine/{entity}")] = quarantined.select(
            *CSV_LINES.columns, "reason"
        )
    published = with_tables(draft, outputs).publish()
    return {
        entity: LoadResult(
            published.read(ENTITIES[entity].name),
            published.read(f"quarantine/{entity}"),
        )
        for entity in lines_by_entity
    }


def _parent_entities(entity: str) -> list[str]:
    return [
        name for name, table in ENTITIES.items() if table in ENTITIES[entity].parents
    ]


def with_ancestors(entities: Sequence[str]) -> set[str]:
    """Return the entities and all their transitive dependencies."""
    return set(entities).union(
        *(with_ancestors(_parent_entities(entity)) for entity in entities)
    )


def row_counts(loads: Mapping[str, LoadResult]) -> DataFrame:
    """Count the input, loaded and rejected lines for each table."""

    def count_lines(load: LoadResult) -> DataFrame:
        rows_by_status = {True: load.rows.select(), False: load.quarantine.select()}
        return union_with_label(rows_by_status, "loaded").agg(
            count("*").alias("line_count"),
            count_if("loaded").alias("row_count"),
            count_if(~col("loaded")).alias("rejected_count"),
        )

    counts = {
        ENTITIES[entity].name: count_lines(load) for entity, load in loads.items()
    }
    return union_with_label(counts, "table_name")
