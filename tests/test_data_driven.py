"""Test the data-driven attribution models against brute-force references and synthetic data with known effects."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from functools import cache
from itertools import permutations

import numpy as np
import pytest

from tests.shop import CHANNELS, ShopDataset
from tests.support import assert_rows_equal, fetch_sql_rows
from touchledger.frames import create_local_df
from touchledger.models import markov, media_mix, mixes, shapley
from touchledger.plans.common_sql import ORDERS, SESSIONS, journeys
from touchledger.plans.data_driven import (
    SEGMENT_PROFILES,
    channel_incrementality,
    channel_order_rates,
    journey_segments,
    market_media_mix,
    markov_removal_attribution,
    media_mix_model,
    shapley_attribution,
)
from touchledger.plans.journeys_sql import CHANNEL_TRANSITIONS_SQL
from touchledger.session import get_parallelism
from touchledger.sources.inputs import Inputs
from touchledger.sources.schemas import MARKET_REVENUE, MARKET_SPEND
from touchledger.sources.tables import Table


def journey_channels(data_dir: str) -> dict[str, list[str]]:
    return dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT conv_id, list(channel_name) FROM {journeys()} GROUP BY conv_id",
        )
    )


def noon_timestamp(day: int) -> str:
    return f"{date(2023, 1, 2) + timedelta(days=day)} 12:00:00"


@pytest.fixture(params=[500, 3], ids=["inlined", "joined"])
def channel_limit(request, monkeypatch):
    monkeypatch.setattr(mixes, "MAX_INLINED_CHANNELS", request.param)


def test_markov_removal_effects_match_iterative_reference(
    spark, awkward_dir, monkeypatch
):
    transitions = fetch_sql_rows(awkward_dir, CHANNEL_TRANSITIONS_SQL)

    def compute_conversion_probability(removed_state: str | None) -> float:
        state_probs = defaultdict(float)
        for _ in range(600):
            previous_probs = state_probs | {"conversion": 1.0, removed_state: 0.0}
            state_probs = defaultdict(float)
            for source, target, _, probability in transitions:
                state_probs[source] += probability * previous_probs[target]
        return state_probs["start"]

    states = {source for source, *_ in transitions} - {"start"}
    baseline = compute_conversion_probability(None)
    effects = {
        state.removeprefix("channel:"): 1
        - compute_conversion_probability(state) / baseline
        for state in states
    }
    order_count = sum(
        count for _, target, count, _ in transitions if target == "conversion"
    )
    expected = [
        (channel, effect, order_count * effect / sum(effects.values()))
        for channel, effect in effects.items()
    ]
    assert_rows_equal(markov_removal_attribution(spark, awkward_dir), expected)

    monkeypatch.setattr(markov, "HUB_CHANNELS", 3)
    assert_rows_equal(markov_removal_attribution(spark, awkward_dir), expected)


def test_markov_removal_effect_is_zero_without_conversions(spark, tmp_path):
    data_dir = ShopDataset().session("s", "u", noon_timestamp(0)).write(tmp_path)
    assert_rows_equal(
        markov_removal_attribution(spark, data_dir), [("Referral", 0.0, 0.0)]
    )


def test_shapley_values_match_mean_over_all_permutations(
    spark, awkward_dir, monkeypatch
):
    user_channels_sql = f"""
        SELECT list(channel_name), first_order IS NOT NULL FROM {SESSIONS}
        LEFT JOIN (SELECT user_id, min(conversion_datetime) AS first_order FROM {ORDERS} GROUP BY 1) USING (user_id)
        WHERE first_order IS NULL OR session_datetime < first_order GROUP BY user_id, first_order"""
    users = [
        (channels, converted)
        for labels, converted in fetch_sql_rows(awkward_dir, user_channels_sql)
        if (channels := set(labels) & set(CHANNELS))
    ]

    @cache
    def compute_coalition_value(coalition: frozenset) -> float:
        outcomes = [converted for channels, converted in users if channels <= coalition]
        return sum(outcomes) / len(outcomes) if outcomes else 0.0

    contributions = defaultdict(list)
    for permutation in permutations(CHANNELS):
        for i, channel in enumerate(permutation):
            contributions[channel].append(
                compute_coalition_value(frozenset(permutation[: i + 1]))
                - compute_coalition_value(frozenset(permutation[:i]))
            )
    expected = [
        (
            channel,
            sum(channel in channels for channels, _ in users),
            np.mean(contributions[channel]),
        )
        for channel in CHANNELS
    ]
    assert_rows_equal(shapley_attribution(spark, awkward_dir), expected)
    monkeypatch.setattr(shapley, "PLAYERS_PER_TASK", 3)
    assert_rows_equal(shapley_attribution(spark, awkward_dir), expected)


def test_shapley_values_with_23_players(spark, tmp_path):
    players = [f"channel {i}" for i in range(23)]
    shop = ShopDataset().order("c", "u", noon_timestamp(1))
    for i in (0, 20, 22):
        shop.session(f"s{i}", "u", noon_timestamp(0), players[i])
    inputs = Inputs(spark, shop.write(tmp_path))
    expected = [
        (name, *((1, 1 / 3) if i in (0, 20, 22) else (0, 0.0)))
        for i, name in enumerate(players)
    ]
    assert_rows_equal(
        shapley.compute_shapley_values(inputs.sessions, inputs.conversions, players),
        expected,
    )


def test_order_rates_match_python_reference(spark, awkward_dir, channel_limit):
    session_counts = dict(
        fetch_sql_rows(
            awkward_dir, "SELECT channel_name, count(*) FROM session_sources GROUP BY 1"
        )
    )
    paths = journey_channels(awkward_dir).values()
    rates = dict.fromkeys(session_counts, 1.0)
    for _ in range(10):
        attributed_orders = dict.fromkeys(session_counts, 0.0)
        for path in paths:
            total_rate = sum(map(rates.get, path))
            for channel in path:
                attributed_orders[channel] += rates[channel] / total_rate
        rates = {
            channel: attributed_orders[channel] / session_counts[channel]
            for channel in session_counts
        }
    expected = [
        (channel, session_counts[channel], attributed_orders[channel], rates[channel])
        for channel in session_counts
    ]
    assert_rows_equal(channel_order_rates(spark, awkward_dir), expected)


def test_segments_converge_with_inertia_at_most_dominant_channel_baseline(
    spark, small_dir, output_dir, channel_limit
):
    paths = journey_channels(small_dir)
    channels = sorted({channel for path in paths.values() for channel in path})
    points = np.array(
        [
            [path.count(channel) / len(path) for channel in channels]
            for path in paths.values()
        ]
    )
    assignments = {
        row.conv_id: row
        for row in journey_segments(spark, small_dir, output_dir=output_dir).collect()
    }
    assert_rows_equal(
        [row[:2] for row in assignments.values()],
        [(conv_id, len(path)) for conv_id, path in paths.items()],
    )

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    segments = np.array([assignments[conv_id].segment for conv_id in paths])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    dominant_channels = points.argmax(axis=1)
    top_channels = [
        channel for channel, _ in Counter(sorted(dominant_channels)).most_common(5)
    ]
    assert len({(*point, segment) for point, segment in zip(points, segments)}) == len(
        np.unique(points, axis=0)
    )
    assert (
        np.isclose(
            distances[np.arange(len(points)), segments], distances.min(axis=1)
        ).mean()
        >= 0.98
    )
    assert compute_inertia(segments) <= compute_inertia(
        np.where(np.isin(dominant_channels, top_channels), dominant_channels, -1)
    )
    assert_rows_equal(
        Table(spark, output_dir, SEGMENT_PROFILES).read(),
        [
            (
                int(segment),
                int((segments == segment).sum()),
                channels[channel_index],
                centroids[segment, channel_index],
            )
            for segment, channel_index in np.argwhere(centroids)
        ],
    )


def test_segmentation_iterates_until_convergence(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("touchledger.models.segments.UNSETTLED_SHARE", 0)
    paths = journey_channels(awkward_dir)
    assignments = journey_segments(spark, awkward_dir).collect()
    channels = {channel for path in paths.values() for channel in path}
    points = np.array(
        [
            [paths[conv_id].count(name) / length for name in channels]
            for conv_id, length, _ in assignments
        ]
    )
    segments = np.array([row.segment for row in assignments])
    distances = np.array(
        [
            ((points - points[segments == segment].mean(axis=0)) ** 2).sum(axis=1)
            for segment in range(6)
        ]
    )
    assert np.allclose(
        distances[segments, np.arange(len(points))], distances.min(axis=0)
    )


@pytest.mark.parametrize("different_mixes", [2, 7])
def test_all_segments_are_used_when_one_channel_dominates_every_journey(
    spark, tmp_path, different_mixes
):
    shop = ShopDataset().session("first", "u", noon_timestamp(0), "Video Ads")
    for day in range(1, different_mixes + 1):
        shop.session(f"s{day}", "u", noon_timestamp(day)).order(
            f"c{day}", "u", noon_timestamp(day + 1)
        )
    segments = {
        row.segment for row in journey_segments(spark, shop.write(tmp_path)).collect()
    }
    assert len(segments) == min(different_mixes, 6)


def test_media_mix_identifies_revenue_driving_channel(spark, tmp_path):
    rng = np.random.default_rng(0)
    spend = {
        channel: rng.gamma(2, scale, 140)
        for channel, scale in {"Works": 50, "Idle": 60, "x": 1, "y": 1}.items()
    }
    adstock = np.convolve(spend["Works"], 0.6 ** np.arange(140))[:140]
    incremental_revenue = 2000 * adstock / (adstock + adstock.mean())
    shop = ShopDataset().session("free", "u", noon_timestamp(0), "Organic Traffic")
    for day in range(140):
        shop.order(
            f"c{day}",
            "u",
            noon_timestamp(day),
            500
            + 2 * day
            + 300 * (day % 7 == 5)
            + incremental_revenue[day]
            + rng.normal(0, 5),
        )
        for channel, costs in spend.items():
            shop.session(
                f"{channel}{day}", "u", noon_timestamp(day), channel, cost=costs[day]
            )
    for i in range(30):
        shop.session(f"once{i}", "u", noon_timestamp(i), f"Flyer {i}", cost=0.5)
    fit = {
        row.channel_name: row
        for row in media_mix_model(spark, shop.write(tmp_path)).collect()
    }
    assert len(fit) == 34 and fit["x"].cost == pytest.approx(spend["x"].sum())
    assert (
        fit["Works"].roas_low
        < incremental_revenue.sum() / spend["Works"].sum()
        < fit["Works"].roas_high
    )
    assert fit["Works"].roas_high < 1.1 * fit["Works"].roas_low
    assert (
        fit["Idle"].roas_low == 0
        and fit["Flyer 3"].roas_high > 10 * fit["Idle"].roas_high
    )
    assert fit["Works"].baseline_error > 5 * fit["Works"].holdout_error
    assert fit["Works"].carry_over == 0.6 and fit["Works"].holdout_error < 0.02
    assert fit["Works"].revenue == pytest.approx(incremental_revenue.sum(), rel=0.15)
    assert fit["Idle"].revenue < 0.03 * incremental_revenue.sum()
    assert 0 < fit["Works"].marginal_roas < fit["Works"].roas


def test_media_mix_merges_partial_aggregates_and_matches_single_task_fit(
    spark, monkeypatch
):
    num_tasks = get_parallelism(spark)
    original_try_shape = media_mix._try_shape

    def try_shape_with_row_limit(sales, batches):
        batches = list(batches)
        if sum(map(len, batches)) > num_tasks:
            raise AssertionError("a shape got more than one row from each task")
        return original_try_shape(sales, iter(batches))

    monkeypatch.setattr(media_mix, "_try_shape", try_shape_with_row_limit)
    costs = np.random.default_rng(0).gamma(2, 50, (40 * num_tasks, 30))
    rows = [
        (1, f"Flyer {i}", day, float(cost)) for (i, day), cost in np.ndenumerate(costs)
    ]
    spend_df = create_local_df(
        spark, rows, "market_id long, channel_name string, day int, cost double"
    )
    rows = [
        (1, day, float(amount)) for day, amount in enumerate(3 * costs[::2].sum(axis=0))
    ]
    revenue_df = create_local_df(spark, rows, "market_id long, day int, revenue double")
    distributed_fit = sorted(media_mix.fit_media_mix(spend_df, revenue_df).collect())
    single_task_fit = sorted(
        media_mix.fit_media_mix_by_market(spend_df, revenue_df)
        .drop("market_id")
        .collect()
    )
    assert [row[0] for row in distributed_fit] == [row[0] for row in single_task_fit]
    np.testing.assert_allclose(
        [row[1:] for row in distributed_fit],
        [row[1:] for row in single_task_fit],
        rtol=1e-6,
        atol=1e-6,
    )


def test_media_mix_requires_21_days_including_days_without_sessions(spark, tmp_path):
    shop = ShopDataset().session("s", "u", noon_timestamp(0), cost=1.0)
    for day in range(1, 20):
        shop.order(f"c{day}", "u", noon_timestamp(day))
    with pytest.raises(ValueError, match="at least 21 days of data, not 20"):
        media_mix_model(spark, shop.write(tmp_path))
    assert (
        media_mix_model(
            spark, shop.order("c20", "u", noon_timestamp(20)).write(tmp_path)
        ).count()
        == 1
    )


def test_media_mix_fits_carry_over_and_roas_per_market(spark, tmp_path):
    rng = np.random.default_rng(0)
    shop = ShopDataset()
    true_roas = {}
    for market, carry_over, days in [(1, 0.2, 200), (2, 0.8, 200), (3, 0.4, 15)]:
        spend = rng.gamma(2, 50, days)
        adstock = np.convolve(spend, carry_over ** np.arange(days))[:days]
        incremental_revenue = 1000 * market * adstock / (adstock + adstock.mean())
        true_roas[market] = np.delete(incremental_revenue, 9).sum() / spend.sum()
        for day in range(days):
            common_fields = 1000 * market + day, market, noon_timestamp(day)[:10]
            shop.add(MARKET_SPEND, (*common_fields, "Radio", spend[day]))
            if day != 9:
                shop.add(
                    MARKET_REVENUE,
                    (*common_fields, 500 + incremental_revenue[day] + rng.normal(0, 5)),
                )
    shop.add(
        MARKET_SPEND,
        (1, 1, "2023-02-30", "Radio", 1e9),
        (2, 1, noon_timestamp(3)[:10], "Free", None),
    )
    shop.add(MARKET_SPEND, (3, 1, noon_timestamp(201)[:10], "Too late", 5.0)).add(
        MARKET_REVENUE, (1, 4, noon_timestamp(0)[:10], 1.0)
    )
    fast_decay, late_spend, slow_decay, short_history = sorted(
        market_media_mix(spark, shop.write(tmp_path)).collect()
    )
    assert (fast_decay.carry_over, slow_decay.carry_over) == (0.2, 0.8)
    assert [fast_decay.roas, slow_decay.roas] == pytest.approx(
        [true_roas[1], true_roas[2]], rel=0.02
    )
    assert (
        late_spend.roas_low == 0
        and short_history.cost > 0
        and short_history.roas is None
    )


@pytest.mark.parametrize("effect", [0, 0.1])
def test_confidence_interval_covers_true_effect_with_random_ad_and_order_times(
    spark, tmp_path, effect
):
    rng = random.Random(0)
    shop = ShopDataset()
    true_incremental_orders = 0
    for i in range(12_000):
        user_id, ad_day = f"u{i}", 14 + rng.randrange(30)
        shop.session(
            f"visit{i}", user_id, noon_timestamp(rng.randrange(28)), "Organic Traffic"
        )
        if rng.random() < 0.2:
            shop.order(f"c{i}", user_id, noon_timestamp(14 + rng.randrange(30)))
        if rng.random() < 0.5:
            shop.session(f"ad{i}", user_id, noon_timestamp(ad_day), "Ad", cost=1.0)
            if rng.random() < effect:
                order_day = ad_day + rng.randrange(1, 30)
                shop.order(f"extra{i}", user_id, noon_timestamp(order_day))
                true_incremental_orders += ad_day < 28 <= order_day < 44
    [ad] = channel_incrementality(
        spark, shop.write(tmp_path), start_date="2023-01-16"
    ).collect()
    assert (
        ad.incremental_low
        < true_incremental_orders
        < ad.incremental_high
        < ad.incremental_low + 100
    )


def test_matching_separates_incremental_lift_from_selection_bias(spark, tmp_path):
    rng, shop = random.Random(0), ShopDataset()
    for i in range(9000):
        user_id, is_loyal = f"u{i}", i % 2 == 0
        if is_loyal:
            shop.session(
                f"old{i}", user_id, noon_timestamp(0), "Organic Traffic"
            ).order(f"first{i}", user_id, noon_timestamp(1))
        shop.session(f"visit{i}", user_id, noon_timestamp(20), "Organic Traffic")
        [ad_channel] = rng.choices(
            [None, "Works", "Retargeting"], [3, 2, 4 if is_loyal else 0.3]
        )
        if ad_channel:
            shop.session(f"ad{i}", user_id, noon_timestamp(21), ad_channel, cost=1.0)
        if rng.random() < 0.05 + 0.4 * is_loyal + 0.2 * (ad_channel == "Works"):
            shop.order(f"c{i}", user_id, noon_timestamp(23)).session(
                f"thanks{i}", user_id, noon_timestamp(24), "Mail", cost=1.0
            )
    result_df = channel_incrementality(
        spark, shop.write(tmp_path), start_date="2023-01-16", exposure_days=8
    )
    retargeting, effective = sorted(result_df.collect())
    assert effective.matched_users == effective.exposed_users == effective.cost
    assert (
        0
        < effective.incremental_low
        < 0.2 * effective.exposed_users
        < effective.incremental_high
    )
    assert retargeting.incremental_low < 0 < retargeting.incremental_high
    assert (
        retargeting.expected_orders / retargeting.exposed_users
        > 2 * effective.expected_orders / effective.exposed_users
    )
