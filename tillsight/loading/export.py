"""Export the warehouse as a CSV delivery in which every row round-trips through the loader."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.types import DataType, DecimalType

from tillsight.loading.refresh import find_rejected_lines
from tillsight.model import DATE, ENTITIES, TIMESTAMP, Table
from tillsight.operators.reshape import union_with_label
from tillsight.quality.rules import Rules, any_null, first_violated_rule
from tillsight.sources.scratch import scratch_scope
from tillsight.sources.sinks import write_csv, write_table


@scratch_scope()
def export_delivery(tables: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Write each entity as CSV and return its exported and quarantined row counts.

    Rows that the loader would reject or alter go to ``quarantine/<entity>`` with their ``reason``,
    as do the rows that reference them.
    """
    exported, counts = {}, {}
    for entity, table in ENTITIES.items():
        df = tables[entity].select(*table.columns)
        key = table.unique[-1]
        validated = df.withColumns(
            {"line_id": col(key), "reason": first_violated_rule(_export_rules(table))}
        )
        parents = {parent.key: exported[parent] for parent in table.parents}
        rejected = find_rejected_lines(validated, table, parents).withColumnRenamed(
            "line_id", key
        )
        quarantined = write_table(
            df.join(rejected, key), f"{target}/quarantine/{entity}"
        )
        exported[table] = df.join(quarantined, key, "left_anti").select(*table.columns)
        written = write_csv(exported[table], f"{target}/{entity}")
        counts[entity] = written.agg(count("*").alias("row_count")).withColumn(
            "quarantined_count", quarantined.select(count("*")).scalar()
        )
    return union_with_label(counts, "entity")


def _export_rules(table: Table) -> Rules:
    """Build the rules that reject rows the delivery format cannot represent."""
    max_lengths = table.max_lengths
    missing_required = any_null(
        name for name in table.columns if name not in table.optional
    )
    unwritable = [
        _unwritable_condition(name, data_type)
        for name, data_type in table.types.items()
    ]
    return {
        "missing_value": " OR ".join(
            [missing_required, *(f"{name} = ''" for name in max_lengths)]
        ),
        "too_long": " OR ".join(
            f"length({name}) > {limit}" for name, limit in max_lengths.items()
        ),
        "line_break": rf"concat({', '.join(max_lengths)}) RLIKE '[\r\n]'",
        "bad_value": " OR ".join(unwritable),
    }


def _unwritable_condition(name: str, data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return f"try_cast({name} AS {data_type.simpleString()}) IS NULL"
    subsecond_check = (
        f" OR extract(SECOND FROM {name}) % 1 > 0" if data_type == TIMESTAMP else ""
    )
    return (
        f"year({name}) NOT BETWEEN 1 AND 9999{subsecond_check}"
        if data_type in (DATE, TIMESTAMP)
        else "false"
    )
