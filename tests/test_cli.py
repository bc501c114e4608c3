import pytest

from tests.compare import assert_matches_spec
from tillsight.catalog import QUERIES
from tillsight.cli import main


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_words = capsys.readouterr().out.split()
    assert set(QUERIES) <= set(help_words)


def test_prints_result_with_query_options_applied(sample_dir, capsys):
    assert main(["unusual_merchant_changes", sample_dir, "--top", "3"]) == 0
    assert capsys.readouterr().out.count("|M0") == 3


def test_writes_full_result_and_does_not_overwrite_existing_output(
    spark, sample_dir, target
):
    assert main(["reserve_exposure", sample_dir, "--output", target]) == 0
    assert main(["refund_counts", sample_dir, "--output", target]) == 1
    assert_matches_spec(spark.read.parquet(target), "reserve_exposure", sample_dir)


def test_validation_failure_prints_error_and_exits_nonzero(sample_dir, capsys):
    assert main(["payment_validation_run", sample_dir, "--strict"]) == 1
    assert "payment validation failed" in capsys.readouterr().err


def test_missing_table_error_includes_table_name(tmp_path, capsys):
    assert main(["refund_counts", str(tmp_path)]) == 1
    assert "fact_payments.parquet" in capsys.readouterr().err
