"""Test physical plan properties that determine whether queries scale to large tables."""

import re

import pytest

from deskmill.operators.canonical import loadable_records
from deskmill.plans.catalog import PLANS
from deskmill.reports.tenant_scope import query_tenant_rows
from deskmill.sources.lake import Lake
from tests.builders import version


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    "name",
    [
        "backfill_window_coverage",
        "dashboard_summary",
        "flatten_payloads",
        "missing_records",
        "table_profile",
        "tenant_isolation_audit",
        "ticket_backlog_daily",
        "time_entries_ticket_at_work",
    ],
)
def test_plan_has_no_cross_joins_nested_loop_joins_or_python_udfs(
    spark, sample_dir, explain, name
):
    plan = explain(PLANS[name](spark, sample_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_current_rows_are_filtered_and_pruned_before_shuffle(
    spark, sample_dir, explain
):
    plan = explain(PLANS["ticket_status_distribution"](spark, sample_dir))
    assert "row_number(), 1, Partial" in plan
    assert "EqualTo(is_current,true)" in plan
    assert "description" not in plan


def test_search_text_columns_are_not_shuffled(spark, sample_dir, explain):
    plan = explain(PLANS["ticket_list_page"](spark, sample_dir))
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any(
        "description" in columns for columns in shuffle_inputs
    )


def test_filter_pushdown_does_not_duplicate_json_parsing(spark, sample_dir, explain):
    lake = Lake(spark, sample_dir)
    table_mapping = lake.mappings["companies"]
    plan = explain(
        loadable_records([lake.raw_records()], table_mapping).where("city = 'x'")
    )
    assert len(re.findall(r'{"seal\w+":\[', plan)) == len(table_mapping.paths)
    assert "EqualTo(endpoint,core_company)" in plan


def test_tenant_query_uses_partition_pruning(site, explain):
    site.put(tickets=[version("1", 1), version("1", 1, tenant_id="b")])
    plan = explain(query_tenant_rows(site.lake.adopt("tickets").read(), "b"))
    assert re.search(r"PartitionFilters: .*tenant_id.* = b\)", plan)


@pytest.mark.parametrize(
    "name", ["ticket_list_page", "ticket_status_distribution", "tenant_ticket_query"]
)
def test_tenant_scoped_plan_lists_only_files_in_tenant_partition(site, name):
    site.put(tickets=[version("1", 1), version("1", 1, tenant_id="b")])
    site.lake.adopt("tickets")
    input_files = PLANS[name](site.spark, site.out_dir, tenant="b").inputFiles()
    assert input_files and all("/tenant_id=b/" in file for file in input_files)


def test_point_in_time_join_reads_materialized_inputs_instead_of_source_files(
    spark, sample_dir
):
    input_files = PLANS["time_entries_ticket_at_work"](spark, sample_dir).inputFiles()
    assert input_files and not any(sample_dir in file for file in input_files)
