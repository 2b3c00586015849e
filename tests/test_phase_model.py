"""Test the three-phase model against worked examples and a pairwise reference implementation."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.shop import UNPAID_CHANNELS, ShopDataset
from tests.support import assert_rows_equal, fetch_sql_rows
from touchledger.operators.phase_model import (
    PHASES,
    Direction,
    PhaseModel,
    RedistributionRule,
    load_rules,
)
from touchledger.plans.common_sql import journeys
from touchledger.plans.maintenance import install_standard_rules
from touchledger.plans.phases import redistribute_closer
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import REDISTRIBUTION_RULES

WEIGHTS = {"initializer": 0.5, "holder": 0.3, "closer": 0.2}


def test_credit_matches_worked_example(spark, golden_dir):
    inputs = Inputs(spark, golden_dir)
    model = PhaseModel(dict.fromkeys(PHASES, 1 / 3), load_rules(inputs.rules))
    credit_df = model.score(inputs.sessions, inputs.conversions)
    expected = [
        ("c2", "s1", 12 / 114),
        ("c2", "s2", 31 / 114),
        ("c2", "s3", 27 / 114),
        ("c2", "s4", 44 / 114),
    ]
    assert_rows_equal(credit_df.filter(F.col("conv_id") == "c2"), expected)


def compute_expected_credit(
    sessions: list[tuple], rules: dict[str, RedistributionRule]
) -> list[float]:
    """Compute credit for one journey of (channel, holder, closer, impression) tuples by pairwise redistribution."""
    size = len(sessions)
    interaction_weights = [0.5 if session[3] == 1 else 1.0 for session in sessions]
    scores = {
        "initializer": [interaction_weights[i] / (i + 1) for i in range(size)],
        "holder": [interaction_weights[i] * (sessions[i][1] == 1) for i in range(size)],
        "closer": [
            interaction_weights[i] * (sessions[i][2] == 1) / (size - i)
            for i in range(size)
        ],
    }
    phase_shares = {
        phase: [score / sum(values) for score in values]
        for phase, values in scores.items()
        if any(values)
    }
    credit = [0.0] * size
    for phase, shares in phase_shares.items():
        rule = rules[phase]
        eligible = [
            i
            for i in range(size)
            if sessions[i][0] not in rule.channels
            and round(shares[i], 9) >= rule.receive_threshold
        ]
        for donor, share in enumerate(shares):
            candidates = {
                Direction.EARLIER: range(donor),
                Direction.LATER: range(donor + 1, size),
                Direction.ANY: range(size),
            }
            recipients = [
                i
                for i in eligible
                if i in candidates[rule.direction]
                and sessions[donor][0] in rule.channels
            ] or [donor]
            for i in recipients:
                credit[i] += (
                    share
                    / len(recipients)
                    * WEIGHTS[phase]
                    / sum(map(WEIGHTS.get, phase_shares))
                )
    return credit


@pytest.mark.parametrize("turn", range(3))
def test_credit_matches_reference_across_phases_directions_and_thresholds(
    spark, awkward_dir, eager_splitting, turn
):
    rules = {
        phase: RedistributionRule(
            list(Direction)[(i + turn) % 3],
            [0.0, 0.01, 0.25][(i + 2 * turn) % 3],
            (*UNPAID_CHANNELS, "", "Social Ads"),
        )
        for i, phase in enumerate(PHASES)
    }
    columns = "conv_id, session_id, channel_name, holder_engagement, closer_engagement, impression_interaction"
    expected = []
    for _, rows in groupby(
        fetch_sql_rows(
            awkward_dir, f"SELECT {columns} FROM {journeys()} ORDER BY conv_id, p"
        ),
        lambda row: row[0],
    ):
        journey = list(rows)
        expected += [
            (*row[:2], share)
            for row, share in zip(
                journey, compute_expected_credit([row[2:] for row in journey], rules)
            )
        ]
    inputs = Inputs(spark, awkward_dir)
    actual = (
        PhaseModel(WEIGHTS, rules).score(inputs.sessions, inputs.conversions).collect()
    )
    assert_rows_equal(actual, expected)
    assert min(row.ihc for row in actual) >= 0


@pytest.mark.parametrize(
    ("threshold", "after"), [(0.666666667, [0.0, 1.0]), (0.666666668, [1 / 3, 2 / 3])]
)
def test_redistributes_only_when_share_rounded_to_nine_decimals_meets_threshold(
    spark, tmp_path, threshold, after
):
    shop = ShopDataset().add(
        REDISTRIBUTION_RULES,
        *(
            ("strict", phase, "later_sessions_only", threshold, ["Mail", None])
            for phase in PHASES
        ),
    )
    shop.session("s1", "u", "2023-08-01 09:00:00", "Mail", "c").session(
        "s2", "u", "2023-08-01 10:00:00", flags="c"
    )
    shares_df = redistribute_closer(
        spark,
        shop.order("c", "u", "2023-08-02 00:00:00").write(tmp_path),
        rule_set="strict",
    )
    assert_rows_equal(
        shares_df.select("session_id", "share_after"), zip(["s1", "s2"], after)
    )


def test_standard_rules_are_installed_only_on_request_and_when_no_rules_exist(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match=REDISTRIBUTION_RULES.name):
        load_rules(Inputs(spark, str(tmp_path)).rules)
    install_standard_rules(spark, str(tmp_path))
    with pytest.raises(ValueError, match="already has"):
        install_standard_rules(spark, str(tmp_path))
    rules = load_rules(Inputs(spark, str(tmp_path)).rules)
    assert [
        (rule.direction, rule.receive_threshold, len(rule.channels))
        for rule in rules.values()
    ] == [
        (Direction.EARLIER, 0, 16),
        (Direction.ANY, 0, 16),
        (Direction.LATER, 0.1, 3),
    ]


def test_rejects_incomplete_rule_set_or_invalid_direction(spark, tmp_path):
    shop = ShopDataset().add(
        REDISTRIBUTION_RULES,
        *(("misspelt", phase, "sideways", 0.0, []) for phase in PHASES),
    )
    rules = Inputs(spark, shop.write(tmp_path)).rules
    with pytest.raises(ValueError, match="exactly one rule"):
        load_rules(rules, "absent")
    with pytest.raises(ValueError, match="sideways"):
        load_rules(rules, "misspelt")
