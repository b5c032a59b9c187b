from datetime import date

import pytest

from deskmill import cli
from deskmill.plans import SNAPSHOT_TIME
from tests.builders import june, collect_sorted_rows, version


def test_options_are_derived_from_plan_parameters():
    command_line = "ticket_list_page data --priorities Low High --first-day 2025-01-02 --page 3 --search="
    options = cli.build_parser().parse_args(command_line.split())
    assert (options.priorities, options.first_day) == (
        ["Low", "High"],
        date(2025, 1, 2),
    )
    assert (options.page, options.search, options.limit) == (3, None, 20)


def test_sample_time_and_tenant_are_not_used_as_defaults():
    parser = cli.build_parser()
    assert parser.parse_args(["ticket_trend", "data"]).now != SNAPSHOT_TIME
    with pytest.raises(SystemExit):
        parser.parse_args(["tenant_migration", "data"])


def test_save_option_writes_result_as_parquet(site, monkeypatch, tmp_path):
    monkeypatch.setattr(cli, "build_session", lambda master: site.spark)
    site.put(tickets=[version("1", 1, 5), version("2", 5)])
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "tickets_as_of",
            site.data_dir,
            "--moment",
            "2025-06-02",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        site.spark.read.parquet(output_path), "id", "effective_date"
    ) == [("1", june(1))]
