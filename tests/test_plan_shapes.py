"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql.functions import least, lit
from airtoll.operators.panel import wide_panel
from airtoll.operators.sampling import with_content_key
from airtoll.queries import (
    evaluation,
    loading,
    mortality,
    preparation,
    profiles,
    readings,
)
from airtoll.schema import FEATURES
from airtoll.sources.tables import read_table
from airtoll.storage.batches import KeyedTable


@pytest.fixture
def plan(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def count_nodes(plan_text: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (loading.load_tsv_observations, 0),
        (preparation.train_test_split, 0),
        (preparation.assign_folds, 0),
        (preparation.rebalance_classes, 0),
        (profiles.preview_rows, 0),
        (profiles.describe_features, 1),
        (evaluation.regression_metrics, 1),
        (mortality.unmatched_county_years, 2),
        (readings.annual_summary_from_readings, 2),
        (evaluation.auc_score, 3),
        (mortality.fill_panel_gaps, 2),
    ],
)
def test_number_of_shuffles(spark, tiny_data, as_if_large, plan, query, n_shuffles):
    assert count_nodes(plan(query(spark, tiny_data)), "Exchange") == n_shuffles


def test_panel_join_shuffles_each_side_once(spark, tiny_data, as_if_large, plan):
    dfs = [
        read_table(spark, tiny_data, name)
        for name in ("air_observations", "mortality_rates")
    ]
    assert count_nodes(plan(wide_panel(*dfs)), "Exchange") == 2


def test_gap_filling_sorts_once_before_adding_columns(spark, empty_data, plan):
    plan_text = plan(mortality.fill_panel_gaps(spark, empty_data))
    sort_inputs = re.findall(r"^\(\d+\) Sort\b.*\nInput (.*)", plan_text, re.MULTILINE)
    sorted_columns = [re.findall(r"(\w+)#", columns) for columns in sort_inputs]
    assert sorted_columns == [["county_id", "yr", "obs_id", *FEATURES]]


def test_csv_lines_are_split_only_once(spark, tiny_data, plan):
    assert plan(loading.load_csv_observations(spark, tiny_data)).count("split(") == 1


def test_scans_prune_columns_and_push_down_filters(spark, tiny_data, plan):
    plan_text = plan(readings.annual_summary_from_readings(spark, tiny_data))
    assert "remark" not in plan_text and "GreaterThanOrEqual(aqi,0)" in plan_text


def test_worst_counties_applies_partial_top_n_before_shuffle(spark, tiny_data, plan):
    assert "row_number(), 10, Partial" in plan(
        mortality.worst_counties(spark, tiny_data)
    )


def test_keyed_table_merges_small_upserts_without_shuffle(spark, tmp_path, plan):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.put(spark.range(1000), 0)
    table.put(spark.range(3), 1)
    assert count_nodes(plan(table.current()), "Exchange") == 0


def assert_payload_not_shuffled(archives_df, expected_ids: range) -> None:
    """Assert that over 95% of rows stay in their input partition, assuming four of 250 ids each."""
    partitions = archives_df.select("archive_id", "zip_bytes").rdd.glom().collect()
    assert sorted(row.archive_id for part in partitions for row in part) == list(
        expected_ids
    )
    n_unshuffled = sum(
        row.archive_id // 250 == i for i, part in enumerate(partitions) for row in part
    )
    assert n_unshuffled > 0.95 * len(expected_ids)


def test_content_key_scans_once_and_reshuffles_only_hot_keys(spark, plan):
    keyed_df = with_content_key(
        spark.range(300_000).select(least("id", lit(10)).alias("value"))
    )
    assert len(keyed_df.toArrow()) == 300_000
    final_plan = plan(keyed_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Range") == 1 and final_plan.count("ReusedExchange") == 1
    main_branch = final_plan.partition("Range")[0]
    assert main_branch.count("Exchange") == 1
