"""Tests for report jobs with no fixed expected output, their side effects, and their physical query plans."""

import re

import pytest

from tabflow.operators.batches import CountMismatchError
from tabflow.plans.experiments import holdouts, selection
from tabflow.plans.exploration import profiles, sampling
from tabflow.plans.monitoring import call_reports, scraped
from tabflow.sources.frames import read_dataset
from tests.support import assert_same_rows, collect_sorted_rows


def test_random_holdout_reports_split_sizes(spark, tiny_dir):
    pdf = sampling.random_holdout(spark, tiny_dir).toPandas()
    assert {*pdf.total_rows} == {len(pdf)}
    assert {*pdf.test_rows} == {(pdf.split == "test").sum()} == {-(-len(pdf) // 5)}


def test_stratified_holdout_reports_test_size_per_class(spark, small_dir):
    pdf = sampling.stratified_holdout(spark, small_dir).toPandas()
    assert pdf.stratified.all() and (pdf.split == "test").sum() == -(-len(pdf) // 5)
    for _, group in pdf.groupby("cover_type"):
        (test_size,) = {*group.class_test_rows}
        assert (
            test_size
            == (group.split == "test").sum()
            == pytest.approx(len(group) / 5, abs=1)
        )


def test_repeated_folds_assign_every_record_in_every_repeat(spark, tiny_dir):
    folds = (
        sampling.repeated_folds(spark, tiny_dir)
        .toPandas()
        .pivot(index="record_id", columns="repeat_idx", values="fold")
    )
    assert list(folds.columns) == list(range(5)) and folds.isin(range(10)).all(
        axis=None
    )


def test_wide_crosstab_has_one_column_per_island(spark, tiny_dir):
    wide_df = profiles.species_by_island_wide(spark, tiny_dir)
    unpivoted_rows = [
        (row.species, name.rstrip("_"), row[name])
        for row in wide_df.collect()
        for name in wide_df.columns[1:]
    ]
    assert len({name.lower() for name in wide_df.columns}) == len(wide_df.columns)
    assert_same_rows(
        unpivoted_rows, profiles.species_by_island(spark, tiny_dir).collect()
    )


def test_encounter_report_overwrites_existing_output_and_flags_missing_weight(
    spark, workspace, tiny_dir
):
    report_table = workspace.table("report").replace(spark.range(1))
    profiles.encounter_report(spark, tiny_dir, report_table.location.path)
    report_df = report_table.read()
    assert ("weight", "missing") in collect_sorted_rows(
        report_df.where("section = 'alert'"), "column_name", "item"
    )


def test_reconciliation_raises_when_fail_on_mismatch_is_set(spark, small_dir):
    with pytest.raises(CountMismatchError):
        holdouts.reconciled_sizes(spark, small_dir, fail_on_mismatch=True)


def test_publish_best_runs_is_idempotent(spark, workspace, tiny_dir):
    inputs = [
        read_dataset(spark, tiny_dir, name)
        for name in ("training_runs", "run_log", "registry_events")
    ]
    assert collect_sorted_rows(
        selection.publish_best_runs(workspace, *inputs)
    ) == collect_sorted_rows(selection.publish_best_runs(workspace, *inputs))


@pytest.mark.parametrize(
    "job, unread, pushed",
    [
        (holdouts.run_metrics, "probabilities", "IsNotNull(true_class)"),
        (selection.leaderboards, "class_labels", "EqualTo(kind,param)"),
        (scraped.counter_rates, None, "StringEndsWith(metric,_total)"),
        (
            scraped.latency_quantiles,
            None,
            "EqualTo(metric,predict_latency_seconds_bucket)",
        ),
        (
            call_reports.latency_histograms,
            "started_at",
            "GreaterThanOrEqual(latency_s,0.0)",
        ),
        (
            call_reports.hourly_percentiles,
            "instance",
            "GreaterThanOrEqual(latency_s,0.0)",
        ),
        (profiles.encounter_correlations, "race", None),
        (sampling.repeated_folds, "island", None),
    ],
)
def test_plans_prune_columns_push_down_filters_and_avoid_slow_operators(
    spark, tiny_dir, capsys, job, unread, pushed
):
    job(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert pushed is None or pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert unread is None or unread not in "".join(re.findall("ReadSchema: .*", plan))
    assert not re.search(
        "EvalPython|CartesianProduct|NestedLoopJoin|SinglePartition", plan
    )
