"""Tests for approximate queries: sketch error bounds and model quality on held-out data."""

import json
from bisect import bisect_left, bisect_right
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from terrashelf.plans.inventory.discovery import propose_products
from terrashelf.plans.operations import invocations as calls_plan
from terrashelf.plans.operations.models import predict_timeout_risk
from terrashelf.plans.usage import places, trends
from terrashelf.sources.archive import Archive
from tests.brute_force import inventory, invocations, usage
from tests.brute_force.common import group_by, find_product, template_prefix
from tests.support.comparison import assert_same_rows, rows_of
from tests.support.queries import QUERIES
from tests.support.rows import parse_utc, make_dataframe

TRAIN_BEFORE = parse_utc("2020-07-01")


@pytest.fixture(params=["odd", "large_sample"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile, relative_error):
    sorted_values, count = sorted(values), len(values)
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank
    assert (
        min_rank - (relative_error * count + 1)
        <= quantile * count
        <= max_rank + (relative_error * count + 1)
    )


def test_approx_distinct_file_counts_are_within_five_percent(spark, tables):
    exact = usage.exact_distinct_files(tables)
    actual = {
        row[:2]: row[2:]
        for row in rows_of(QUERIES["usage_distinct_files_approx"](spark, tables.folder))
    }
    assert actual == {
        group: (rows, pytest.approx(files, rel=0.05, abs=2))
        for group, (rows, files) in exact.items()
    }


def test_inventory_profile_is_within_error_bounds(spark, tables):
    groups = inventory.rows_by_product_and_kind(tables)
    for row in QUERIES["inventory_profile_approx"](spark, tables.folder).collect():
        versions = groups.pop((row.product_name, row.kind))
        assert row.row_count == len(versions)
        assert row.key_estimate == pytest.approx(
            len({version.object_key for version in versions}), rel=0.05, abs=2
        )
        if sizes := [
            version.size_bytes for version in versions if version.size_bytes is not None
        ]:
            assert_near_quantile(row.p50_bytes, sizes, 0.5, 0.005)
            assert_near_quantile(row.p99_bytes, sizes, 0.99, 0.005)
        else:
            assert row.p50_bytes is row.p99_bytes is None
    assert not groups


def test_duration_percentiles_are_within_error_bounds(spark, tables):
    groups = group_by(
        invocations.get_calls_with_metrics(tables),
        lambda call: (call.function_name, call.memory_mb),
    )
    for row in QUERIES["duration_percentiles_approx"](spark, tables.folder).collect():
        durations = [
            float(call.duration)
            for call in groups.pop((row.function_name, row.memory_mb))
        ]
        assert (row.call_count, row.max_ms) == (len(durations), max(durations))
        for estimate, quantile in (
            (row.p50_ms, 0.5),
            (row.p95_ms, 0.95),
            (row.p99_ms, 0.99),
        ):
            assert_near_quantile(estimate, durations, quantile, 0.002)
    assert not groups


def test_forecast_reports_actuals_and_baselines_for_held_out_months(spark, tables):
    expected = []
    for product, rows in group_by(
        usage.usage_product_trend(tables), lambda row: row[0]
    ).items():
        training_hits = [row[2] for row in rows[:-3]]
        if len(training_hits) >= 3 and sum(training_hits):
            expected += [
                (product, row[1], row[2], fmean(training_hits[-3:]))
                for row in rows[-3:]
            ]
    forecast_df = QUERIES["usage_forecast"](spark, tables.folder)
    assert_same_rows(forecast_df.drop("forecast_hits"), expected)
    assert all(0 <= row.forecast_hits < float("inf") for row in forecast_df.collect())


def test_forecast_outperforms_baseline_on_held_out_months(spark, large_sample):
    rows = QUERIES["usage_forecast"](spark, large_sample.folder).collect()
    errors = {
        name: sum(abs(row[name] - row.actual_hits) for row in rows)
        for name in ("forecast_hits", "baseline_hits")
    }
    assert errors["forecast_hits"] < errors["baseline_hits"]


def test_held_out_months_do_not_leak_into_forecast(spark):
    def run_forecast(hits):
        trend_df = make_dataframe(
            spark,
            "product string, month string, hits bigint",
            [("p", f"2020{n:02d}", h) for n, h in enumerate(hits, 1)],
        )
        return sorted(
            rows_of(trends.forecast_usage(trend_df).select("month", "forecast_hits"))
        )

    assert (
        run_forecast([10, 20, 25, 40, 1, 2, 3])
        == run_forecast([10, 20, 25, 40, 900, 0, 70])
        != []
    )
    assert run_forecast([10, 20, 1, 2, 3]) == []


def test_tiles_are_assigned_to_nearest_centroid(spark, tables):
    result_df = QUERIES["tile_demand_clusters"](spark, tables.folder)
    assert_same_rows(result_df.drop("cluster"), usage.seasonal_profiles(tables))
    clusters = group_by(sorted(rows_of(result_df)), lambda row: row[-1])
    assert list(clusters) == [0, 1, 2, 3]
    centroids = [
        [fmean(row[axis] for row in members) for axis in range(2, 6)]
        for members in clusters.values()
    ]
    for row in rows_of(result_df):
        sq_distances = [
            sum((a - b) ** 2 for a, b in zip(row[2:6], centroid, strict=True))
            for centroid in centroids
        ]
        assert sq_distances[row[-1]] <= min(sq_distances) + 1e-9
    assert_same_rows(
        places.cluster_profiles(result_df.drop("cluster").repartition(5)),
        rows_of(result_df),
    )


@pytest.mark.parametrize("shape_count", [1, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_profiles(spark, shape_count):
    rows = [
        (f"t{n:03d}", (n % shape_count) ** 6 / 1e4, 0.0, 0.0, 0.0) for n in range(40)
    ]
    profiles_df = make_dataframe(
        spark, "spatial_id string, q1 double, q2 double, q3 double, q4 double", rows
    )
    assignments = set(
        rows_of(places.cluster_profiles(profiles_df).select("q1", "cluster"))
    )
    assert len(assignments) == shape_count
    assert {cluster for _, cluster in assignments} == set(range(min(shape_count, 4)))


def test_timeout_risk_scores_each_held_out_invocation(spark, tables):
    batch_sizes = invocations.batch_sizes(tables)
    expected = [
        (
            call.invocation_id,
            call.memory_mb,
            batch_sizes[call.invocation_id],
            call.timed_out,
        )
        for call in invocations.calls(tables).values()
        if call.memory_mb is not None
        and batch_sizes[call.invocation_id]
        and call.invoked_at >= TRAIN_BEFORE
        if call.status not in ("no_log", "bad_log")
    ]
    scored_df = QUERIES["timeout_risk_model"](spark, tables.folder)
    assert_same_rows(scored_df.drop("risk"), expected)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_timeout_risk_auc_and_calibration_on_held_out_invocations(spark, large_sample):
    archive = Archive(spark, large_sample.folder)
    calls_df = calls_plan.get_distinct_invocations(archive.table("function_logs"))
    messages_df = archive.table("queue_messages")
    rows = predict_timeout_risk(calls_df, messages_df, TRAIN_BEFORE).collect()
    neg_scores = sorted(row.risk for row in rows if not row.timed_out)
    pos_ranks = [
        (bisect_left(neg_scores, row.risk) + bisect_right(neg_scores, row.risk)) / 2
        for row in rows
        if row.timed_out
    ]
    assert fmean(pos_ranks) / len(neg_scores) >= 0.8
    assert 1 / 1.5 <= sum(row.risk for row in rows) / len(pos_ranks) <= 1.5

    flipped_df = calls_df.withColumn(
        "timed_out", F.col("timed_out") != (F.col("invoked_at") >= TRAIN_BEFORE)
    )
    expected = [(row.invocation_id, row.risk) for row in rows]
    assert_same_rows(
        predict_timeout_risk(flipped_df, messages_df, TRAIN_BEFORE).select(
            "invocation_id", "risk"
        ),
        expected,
    )
    no_timeouts_df = predict_timeout_risk(
        calls_df.withColumn("timed_out", F.lit(False)), messages_df, TRAIN_BEFORE
    )
    assert {row.risk for row in no_timeouts_df.collect()} == {0.0}


def test_proposed_templates_match_source_datasets(spark, tables):
    unmatched_keys = [
        key for key in inventory.metadata_keys(tables) if not find_product(tables, key)
    ]
    proposals = QUERIES["path_template_discovery"](spark, tables.folder).collect()
    assert sum(row.dataset_count for row in proposals) == len(unmatched_keys)
    assert all(row.catalog_structure == "[]" for row in proposals if not row.prefix)
    for row in (row for row in proposals if row.prefix):
        sizes = json.loads(row.level_sizes)
        assert (
            len(sizes) == len(json.loads(row.catalog_structure))
            and sizes[-1]["catalog_count"] == row.catalog_count
        )
        template = json.loads(row.catalog_structure)[-1]
        folders = [
            template_prefix(template, key)
            for key in unmatched_keys
            if key.startswith(f"{row.prefix}/")
        ]
        assert (
            sum(
                folder is not None and folder.startswith(row.prefix)
                for folder in folders
            )
            >= row.fitting_count
        )


def test_discovery_recovers_products_removed_from_config(spark, large_sample):
    archive = Archive(spark, large_sample.folder)
    proposals_df = propose_products(
        archive.table("object_inventory"), replace(archive.config, products=())
    )
    templates_by_prefix = {
        row.prefix: tuple(json.loads(row.catalog_structure))
        for row in proposals_df.collect()
    }
    tiled = [
        product
        for product in archive.config.products
        if product.templates[0] in ("x_{x}", "lon_{lon}")
    ]
    in_use = [
        p
        for p in tiled
        if any(
            key.startswith(f"{p.prefix}/")
            for key in inventory.metadata_keys(large_sample)
        )
    ]
    assert len(in_use) >= 10 and any(len(p.templates) == 3 for p in in_use)
    for product in in_use:
        templates_with_year = (
            *product.templates,
            f"{product.templates[-1]}/{{year:4}}",
        )
        assert templates_by_prefix[product.prefix] in (
            product.templates,
            templates_with_year,
        )
