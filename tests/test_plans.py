"""Tests for physical plan properties that affect performance on large tables."""

import pytest

from shelflists.catalog import ParquetCatalog
from shelflists.defaults import AS_OF
from shelflists.plans import builtin
from shelflists.plans.lists import rank_titles
from shelflists.plans.new_titles import newest_copies, pool_candidates
from shelflists.ready_made import QUERIES
from shelflists.sources import scratch


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(plan_of, monkeypatch):
    """Return a function that runs a query and captures the plans of its writes and its result."""

    def capture_plans(name, *args):
        written_dfs, write_table = [], scratch.write_table

        def write_table_spy(df, path):
            written_dfs.append(df)
            return write_table(df, path)

        monkeypatch.setattr(scratch, "write_table", write_table_spy)
        result_df = QUERIES[name](*args)
        return "\n\n".join(map(plan_of, [*written_dfs, result_df]))

    return capture_plans


def find_scan_nodes(plan, table):
    return [node for node in plan.split("\n\n") if f"/{table}.parquet" in node]


def test_most_borrowed_types_share_one_pruned_loan_scan(spark, data_dir, plan_of):
    types = [list_type for list_type in builtin.ALL_TYPES if list_type.family == "top"]
    plan = plan_of(rank_titles(ParquetCatalog(spark, data_dir), types, AS_OF))
    [loan_scan] = find_scan_nodes(plan, "circulation")
    assert "GreaterThan(xact_start,2016-04-02" in loan_scan
    assert (
        "struct<target_copy:bigint,circ_lib:bigint,xact_start:timestamp_ntz>"
        in loan_scan
    )
    assert "row_number(), 100, Partial" in plan
    assert not find_scan_nodes(plan, "record_entry")


def test_candidate_pools_share_one_scan_and_are_limited_before_shuffle(
    spark, data_dir, plan_of
):
    catalog = ParquetCatalog(spark, data_dir)
    types = [list_type for list_type in builtin.ALL_TYPES if list_type.family == "new"]
    plan = plan_of(
        newest_copies(pool_candidates(catalog, types, catalog["item_copy"]), types)
    )
    [copy_scan] = find_scan_nodes(plan, "item_copy")
    assert "EqualTo(opac_visible,true)" in copy_scan
    assert "row_number(), 300, Partial" in plan


def test_daily_notice_run_pushes_down_date_filter(spark, data_dir, plans_of):
    plan = plans_of("notice_digest_days_back", spark, data_dir)
    assert "GreaterThanOrEqual(run_time,2016-06-30" in plan


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize(
    "name",
    ["new_titles_system", "top_loans_90d_system", "top_list_overlap", "also_borrowed"],
)
def test_joins_do_not_require_broadcast_or_cartesian_product(
    spark, tiny_dir, plans_of, name
):
    plan = plans_of(name, spark, tiny_dir)
    for operator in ("Broadcast", "CartesianProduct", "SinglePartition", "EvalPython"):
        assert operator not in plan
