"""Tests for training set sampling and model fitting."""

import json
import math
from pathlib import Path

import pytest

from tests.shop import ShopDataset, build_golden_shop
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows
from touchledger.operators.training import sample_journeys, sample_size
from touchledger.plans.attribution import score_journeys
from touchledger.plans.common_sql import journeys
from touchledger.plans.stages import (
    sample_conversions,
    select_sampled_journeys,
    training_order,
)
from touchledger.plans.stages_sql import JOURNEY_RECORDS_SQL
from touchledger.plans.training import (
    PHASE_WEIGHTS,
    fit_phase_weights,
    load_model,
    training_set_export,
)
from touchledger.sources.inputs import TRAINING_SET_FOLDER, Inputs
from touchledger.sources.schemas import TRAINING
from touchledger.sources.tables import Table
from touchledger.sources.versions import VersionedFolder


def test_sample_size_rounds_down_without_floating_point_error():
    assert [
        sample_size(100, 0.29),
        sample_size(7, 0.25),
        sample_size(3, 0.25),
        sample_size(5, 1),
    ] == [29, 1, 0, 5]
    with pytest.raises(ValueError):
        sample_size(10, 1.5)


def test_export_contains_quarter_of_journeys_complete_and_sorted(
    spark, awkward_dir, output_dir, eager_splitting
):
    exported = collect_rows(
        training_set_export(spark, awkward_dir, output_dir=output_dir)
    )
    select_list = ", ".join(TRAINING.columns)
    records = fetch_sql_rows(
        awkward_dir,
        f"SELECT {select_list} FROM ({JOURNEY_RECORDS_SQL}) ORDER BY 1, session_datetime, 2",
    )
    sampled_ids = {row[0] for row in exported}
    expected = [row for row in records if row[0] in sampled_ids]
    assert len(sampled_ids) == len({row[0] for row in records}) // 4
    assert_rows_equal(exported, expected)

    files = sorted(
        Path(
            VersionedFolder(spark, f"{output_dir}/{TRAINING_SET_FOLDER}").current_path()
        ).glob("part-*")
    )
    written_records = [
        record for file in files for record in json.loads(file.read_text())
    ]
    assert written_records == [dict(zip(TRAINING.columns, row)) for row in expected]
    assert_rows_equal(
        training_order(spark, awkward_dir),
        [(row_number, *row) for row_number, row in enumerate(expected, start=1)],
    )
    assert_rows_equal(
        select_sampled_journeys(spark, awkward_dir).select(*TRAINING.columns), expected
    )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)

    def get_sampled_ids(conversions_df, seed):
        return {
            row.conv_id
            for row in sample_journeys(
                inputs.sessions, conversions_df, 0.5, seed
            ).conversions.collect()
        }

    assert (
        get_sampled_ids(inputs.conversions, 7)
        == get_sampled_ids(inputs.conversions.repartition(5, "revenue"), 7)
        != get_sampled_ids(inputs.conversions, 8)
    )


def test_sample_is_unbiased_by_journey_length_date_or_id(spark, medium_dir):
    sampled_ids = {
        row.conv_id for row in sample_conversions(spark, medium_dir).collect()
    }
    for group_expr in ("least(n, 6)", "left(conv_date, 9)", "left(conv_id, 2)"):
        groups = fetch_sql_rows(
            medium_dir,
            f"SELECT list(conv_id) FROM {journeys()} WHERE p = 1 GROUP BY {group_expr} HAVING count(*) >= 100",
        )
        assert groups
        for (conv_ids,) in groups:
            assert abs(
                len(sampled_ids.intersection(conv_ids)) - len(conv_ids) / 4
            ) <= 2 * math.sqrt(len(conv_ids))


def test_scoring_excludes_only_latest_training_export(spark, tmp_path):
    data_dir = build_golden_shop().write(tmp_path)
    training_set_export(spark, data_dir, output_dir=data_dir, fraction=1.0)
    training_ids = {
        row.conversion_id
        for row in training_set_export(
            spark, data_dir, output_dir=data_dir, fraction=0.5
        ).collect()
    }
    scored_ids = {row.conv_id for row in score_journeys(spark, data_dir).collect()}
    assert (
        len(training_ids) == 3
        and scored_ids == {f"c{i}" for i in range(1, 8)} - training_ids
    )


def test_weights_are_persisted_per_conversion_type_and_used_by_later_runs(
    spark, tmp_path, empty_dir
):
    shop = (
        ShopDataset()
        .trained("a", holder=1)
        .trained("a", closer=1)
        .trained("b", holder=2)
        .trained("c", 1, 1, conversion=0)
    )
    data_dir = shop.trained(None, 1, 1).write(tmp_path)
    fit_phase_weights(spark, data_dir, output_dir=data_dir, conversion_type="signup")
    fit_phase_weights(spark, data_dir, output_dir=data_dir, conversion_type="purchase")
    fit_phase_weights(spark, empty_dir, output_dir=data_dir, conversion_type="signup")
    assert Table(spark, data_dir, PHASE_WEIGHTS).read().count() == 6
    inputs = Inputs(spark, data_dir)
    assert load_model(inputs, conversion_type="purchase").weights == {
        "initializer": 0.5,
        "holder": 0.25,
        "closer": 0.25,
    }
    assert set(load_model(inputs, conversion_type="signup").weights.values()) == {1 / 3}
