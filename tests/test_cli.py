from pathlib import Path

import pytest

from hammerlot import cli
from tests.support import collect_sorted_rows


def test_cli_options_are_passed_as_job_arguments(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    options = [
        "--output-dir",
        str(tmp_path),
        "--as-of",
        "2024-01-02",
        "--save",
        result_path,
    ]
    cli.main(["settle_auctions", small_dir, *options])

    assert collect_sorted_rows(
        spark.read.parquet(result_path), "order_id", "price"
    ) == [(5, 50)]
    version_dir = tmp_path / "settlement" / "version=2024-01-02T000000.000000Z"
    table_names = {table_dir.name for table_dir in version_dir.iterdir()}
    assert table_names == {"bid_outcomes", "items", "auction_orders"}


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_readme_documents_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.get_all_jobs() if f"`{name}`" not in readme] == []
