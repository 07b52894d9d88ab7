"""End-to-end CLI tests, from ZIP ingestion to scored observations."""

import math
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from airtoll import cli
from airtoll.cli import get_available_queries, main
from airtoll.functions.numbers import all_finite
from airtoll.schema import FEATURES
from airtoll.sources.tables import read_table
from airtoll.streaming.monitor import error_table
from airtoll.streaming.scoring import read_scores
from tests.support import assert_same_rows


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_published_model_scores_raw_columns_and_exports_rules(
    spark, tiny_data, tmp_path, monkeypatch
):
    outputs = []
    monkeypatch.setattr(cli, "_show", lambda df: outputs.append(df.toPandas()))
    grid = "num_trees=5", "min_leaf_rows=1,30", "feature_subset=all"
    run(
        "publish",
        tiny_data,
        tmp_path / "model",
        tmp_path / "scores",
        "--folds",
        3,
        "--grid",
        *grid,
    )
    fine, coarse = outputs[0].itertuples()
    assert (
        fine.smallest_leaf < 30 <= coarse.smallest_leaf
        and fine.n_leaves > coarse.n_leaves >= 15
    )
    best, other = sorted([fine, coarse], key=lambda candidate: -candidate.cv_auc)
    assert (
        best.is_best
        and not other.is_best
        and best.test_auc > 0.65
        and math.isnan(other.n_scored)
    )

    scores_df = spark.read.parquet(f"{tmp_path}/scores")
    raw_df = read_table(spark, tiny_data, "air_observations").where(
        all_finite(FEATURES)
    )
    expected_df = (
        PipelineModel.load(f"{tmp_path}/model")
        .transform(raw_df)
        .select(
            "obs_id",
            vector_to_array(col("probability"))[1].alias("probability"),
            col("predicted_class").cast("double"),
        )
    )
    assert_same_rows(scores_df, expected_df)
    assert best.n_scored == raw_df.count()

    run("rules", tmp_path / "model", tiny_data, tmp_path / "listing")
    assert list(outputs[1].groupby("tree_no").n_rows.sum()) == [best.n_rows] * 5
    with pytest.raises(SystemExit, match="exists"):
        run("publish", tiny_data, tmp_path / "model", tmp_path / "other scores")


def test_merge_rates_and_model_monitor_commands(spark, tiny_data, tmp_path, capsys):
    run("merge-rates", tiny_data, tmp_path / "rates")
    assert "inserted" in capsys.readouterr().out
    run("stream", "model-monitor", tiny_data, tmp_path / "monitor")
    assert not error_table(spark, f"{tmp_path}/monitor").current().isEmpty()


def test_user_errors_exit_with_message_instead_of_traceback(
    spark, tiny_data, tmp_path, capsys
):
    run("query", "class_balance", tiny_data, "--save", tmp_path / "saved")
    assert "minority_share" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="airtoll query: .* exists"):
        run("query", "class_balance", tiny_data, "--save", tmp_path / "saved")
    with pytest.raises(SystemExit, match="airtoll ingest: .*nowhere does not exist"):
        run("ingest", tmp_path / "nowhere", tmp_path / "lines")


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    for name, query in get_available_queries().items():
        assert query.__doc__ and f"`{name}`" in readme
