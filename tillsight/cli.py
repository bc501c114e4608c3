"""Command-line interface: ``python -m tillsight NAME FOLDER [options]`` runs any job or report."""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException

from tillsight.catalog import QUERIES, Queries
from tillsight.errors import StorageError, TillsightError
from tillsight.reports.publishing import BUSINESS_REPORTS
from tillsight.risk.expectations import Incident
from tillsight.session import build_session
from tillsight.sources import files
from tillsight.sources.sinks import write_csv, write_table

# argparse settings for each optional parameter of the entry points.
OPTIONS = {
    "target": {
        "help": "folder for the job's tables; give the same one again to resume"
    },
    "interval": {
        "help": 'keep running, and look for new files this often, e.g. "1 minute"'
    },
    "strict": {
        "action": "store_true",
        "help": "fail after reporting if any rule is broken",
    },
    "expected_rows": {
        "type": int,
        "help": "the number of rows that the extract should have",
    },
    "reports": {
        "nargs": "+",
        "choices": BUSINESS_REPORTS,
        "metavar": "REPORT",
        "help": "write only these, out of: %(choices)s",
    },
    "compression": {
        "choices": ["gzip", "none"],
        "help": "of the export with a row per payment",
    },
    "merchant_ids": {"nargs": "+", "help": "show these merchants"},
    "year": {"type": int, "help": "the reporting year"},
    "top": {"type": int, "help": "how many merchants to list"},
    "spike_ratio": {
        "type": float,
        "help": "the multiple of a typical month that is a spike",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first day that is not trained on",
    },
    "split": {"type": date.fromisoformat, "help": "the first day of the later period"},
    "min_before": {"type": int, "help": "the fewest attempts in the earlier period"},
    "min_after": {"type": int, "help": "the fewest attempts in the later period"},
    "incident_z": {
        "type": float,
        "help": "the fall, in standard errors, that is an incident",
    },
    "incident": {
        "type": Incident.parse,
        "help": "known trouble, as MERCHANT_ID:YYYY-MM-DD",
    },
    "threshold": {"type": int, "help": "flag from this score on, whatever was decided"},
    "thresholds": {
        "type": json.loads,
        "help": 'limits to change, as JSON: {"NAME": VALUE}',
    },
    "bands": {
        "type": json.loads,
        "help": 'as JSON: {"MEASURE": {"CLASS": [LOW, HIGH]}}',
    },
    "plan": {
        "type": json.loads,
        "help": 'as JSON: {"PAYMENT KIND": {"REASON": SHARE}}',
    },
}
WRITERS = {"parquet": write_table, "csv": write_csv}


def build_parser(queries: Queries) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per query and one option per optional parameter."""
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Payment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="NAME")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "folder", help="the folder with the input tables or delivered files"
        )
        for param in list(inspect.signature(query).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(flag, default=param.default, **OPTIONS[param.name])
        subparser.add_argument(
            "--output", help="write the whole result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=WRITERS, default="parquet", help="of --output"
        )
    return parser


def main(argv: Sequence[str] | None = None, queries: Queries = QUERIES) -> int:
    """Run one command. Return 1 if an input is missing, or data or a folder fails validation."""
    options = vars(build_parser(queries).parse_args(argv))
    query = queries[options.pop("query")]
    folder = options.pop("folder")
    output = options.pop("output")
    write = WRITERS[options.pop("format")]
    try:
        spark = build_session()
        if output and files.exists(spark, output):
            raise StorageError(f"{output} already exists")
        result_df = query(spark, folder, **options)
        if output:
            write(result_df, output)
        else:
            result_df.show(40, truncate=False)
    except (TillsightError, AnalysisException) as error:
        print(f"tillsight: {error}", file=sys.stderr)
        return 1
    return 0
