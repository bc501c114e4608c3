import bz2
import gzip
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_csv_line_rows, create_df
from tests.compare import assert_same_rows, collect_rows
from tillsight.errors import StorageError
from tillsight.model import CSV_LINES
from tillsight.session import run_concurrently
from tillsight.sources import files
from tillsight.sources.delivery import delivery_fingerprint, read_delivery
from tillsight.sources.editions import Edition, Layout
from tillsight.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
    release,
    scratch_scope,
)
from tillsight.sources.sinks import write_csv, write_table

SCHEMA = "n int, month string"
INITIAL_ROWS = [(1, "2025-01"), (2, "2025-02"), (3, "2025-03"), (4, None)]
NUMBERS_LAYOUT = Layout("numbers", part="month", order=("n",))


def test_csv_round_trip_preserves_values(spark, target):
    rng = random.Random(2)
    texts = [
        None,
        "null",
        *("".join(rng.choices('",\\ \n\r\t#é', k=n % 5)) for n in range(500)),
    ]
    typed_values = (Decimal("-0.10"), date(2025, 1, 2), datetime(2025, 3, 9, 2, 30))
    rows = [(text, *typed_values, text) for text in texts]
    schema = "a string, m decimal(15,2), d date, t timestamp_ntz, z string"
    rows.append((None,) * 5)
    assert_same_rows(
        collect_rows(write_csv(create_df(spark, schema, rows), target)), rows
    )


@pytest.mark.parametrize("write", [write_table, write_csv])
def test_writers_overwrite_only_their_own_output(spark, tmp_path, write):
    write(spark.range(5), str(tmp_path / "own"))
    assert write(spark.range(2), str(tmp_path / "own")).count() == 2

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(StorageError):
            write(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_in_scope(spark):
    def create_scratch_file(label: str) -> str:
        return materialize(spark.range(3), label).inputFiles()[0]

    before = create_scratch_file("before")
    with scratch_scope():
        inside = [
            create_scratch_file("inside"),
            *run_concurrently(spark, create_scratch_file, ["thread"]).values(),
        ]
        assert all(files.exists(spark, path) for path in inside)
    after = create_scratch_file("after")
    assert [files.exists(spark, path) for path in (before, *inside, after)] == [
        1,
        0,
        0,
        1,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(
            master="yarn", applicationId="", getCheckpointDir=str
        ),
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "anything")


def test_partially_written_marker_is_treated_as_missing(spark, tmp_path):
    files.write_marker(spark, str(tmp_path / "whole"), "batch-12")
    (tmp_path / "torn").write_text("batch-1")
    markers = [
        files.read_marker(spark, str(tmp_path / name))
        for name in ("whole", "torn", "none")
    ]
    assert markers == ["batch-12", None, None]


def test_cleanup_deletes_intermediates_and_release_deletes_result(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3), "step"))
        return intermediate_dfs[0]

    result_df = materialize_with_cleanup(compute, "result")
    paths = [df.inputFiles()[0] for df in (intermediate_dfs[0], result_df)]
    assert [files.exists(spark, path) for path in paths] == [False, True]
    release(result_df)
    assert not files.exists(spark, paths[1])


@pytest.fixture
def edition(spark, target):
    df = create_df(spark, SCHEMA, INITIAL_ROWS)
    return Edition.current(spark, target).with_rows(NUMBERS_LAYOUT, df).publish()


def test_update_rewrites_only_affected_partitions_and_is_hidden_until_published(
    spark, edition, target
):
    partitions = NUMBERS_LAYOUT.parts_of(edition.read("numbers").filter("n IN (1, 4)"))
    updated_df = edition.read("numbers", partitions).withColumn("month", lit("2025-01"))
    draft = edition.with_rows(NUMBERS_LAYOUT, updated_df, partitions)
    assert_same_rows(
        collect_rows(Edition.current(spark, target).read("numbers")), INITIAL_ROWS
    )

    draft.publish()
    current = Edition.current(spark, target)
    assert_same_rows(
        collect_rows(current.read("numbers")), [*INITIAL_ROWS[:3], (4, "2025-01")]
    )
    march_files = [
        set(snapshot.read("numbers", ["2025-03"]).inputFiles())
        for snapshot in (edition, current)
    ]
    assert march_files[0] == march_files[1]
    # The previous snapshot stays readable so that in-flight readers can finish.
    assert_same_rows(collect_rows(edition.read("numbers")), INITIAL_ROWS)
    assert [Path(path).name for path in current.unused_folders()] == [
        "part=2025-01",
        "part=none",
    ]


def test_partially_written_edition_is_ignored(spark, edition, target):
    Path(target, "editions/000000002.json").write_text('{"number": 2, "tab')
    assert Edition.current(spark, target) == edition
    assert edition.without("numbers").publish() == Edition.current(spark, target)


def test_publish_raises_on_write_conflict(edition):
    edition.without("numbers").publish()
    with pytest.raises(StorageError, match="another job"):
        edition.without("numbers").publish()


def test_write_raises_if_table_exists_in_different_layout(spark, target):
    df = write_table(
        create_df(spark, SCHEMA, INITIAL_ROWS), f"{target}/numbers.parquet"
    )
    with pytest.raises(StorageError, match="not stored this way"):
        Edition.current(spark, target).with_rows(NUMBERS_LAYOUT, df)


def test_lines_are_numbered_across_splits_and_compression_codecs(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_by_file = {
        "customers_1.csv.gz": ["header", "é", "", "last"],
        "disputes_1.csv.bz2": ["header"],
        "merchants/part 1.csv": ["header", "in a folder"],
        "payments/part 1.csv": ["header", "of the same name"],
        "payments_1.csv": ["header", *(f"{n},{'x' * (n % 9)}" for n in range(900))],
        "payments_2.csv": ["header", "", " padded "],
    }
    openers = {".gz": gzip.open, ".bz2": bz2.open, ".csv": open}
    for name, lines in lines_by_file.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        with openers[Path(name).suffix](tmp_path / name, "wb") as file:
            file.write("".join(f"{line}\r\n" for line in lines).encode("utf-8-sig"))
    (tmp_path / "readme.txt").write_text("not part of the delivery")

    expected = [
        tuple(row[name] for name in CSV_LINES.columns)
        for row in make_csv_line_rows(lines_by_file)
    ]
    assert_same_rows(collect_rows(read_delivery(spark, str(tmp_path))), expected)


def test_read_delivery_raises_on_empty_directory(spark, tmp_path):
    with pytest.raises(StorageError, match="holds no files"):
        read_delivery(spark, str(tmp_path))


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    (tmp_path / "payments.csv").write_text("a\n")
    initial_fingerprint = delivery_fingerprint(spark, str(tmp_path))
    assert delivery_fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "disputes.csv").write_text("a\n")
    assert delivery_fingerprint(spark, str(tmp_path)) != initial_fingerprint
