"""The three-phase attribution model.

An order is attributed to the sessions that started the journey (initializer), kept the user engaged (holder) and
led the user to buy (closer). Each phase's credit is split among a journey's sessions, the shares of listed channels
are redistributed, and the phases are combined using weights learned from the training set. The result, ``ihc``, is
non-negative and sums to 1 per journey.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchledger.functions.numeric import is_flag_set, coalesce_zero, round_float_noise
from touchledger.operators.journeys import build_numbered_journeys
from touchledger.operators.ordered import Fold, OrderedGroups, Span
from touchledger.operators.skew import HotKeys
from touchledger.sources.schemas import FLAG_COLUMNS

PHASES = ("initializer", "holder", "closer")
MODEL_INPUTS = ("channel_name", *FLAG_COLUMNS)
DEFAULT_RULE_SET = "default"
DEFAULT_CONVERSION_TYPE = "test_attribution"
IMPRESSION_WEIGHT = 0.5


class Direction(StrEnum):
    """The direction in which a donor session's credit is redistributed."""

    EARLIER = "earlier_sessions_only"
    ANY = "any_session"
    LATER = "later_sessions_only"

    @property
    def opposite(self) -> Direction:
        """The reverse direction, from a receiving session to its donors."""
        return {
            Direction.EARLIER: Direction.LATER,
            Direction.LATER: Direction.EARLIER,
        }.get(self, self)

    def folds(self, name: str, value: Column) -> dict[str, Fold]:
        """Return the aggregates for ``total``. ``LATER`` uses the total minus the running sum to avoid a second sort."""
        frames = {
            Direction.EARLIER: [Span.BEFORE],
            Direction.ANY: [Span.ALL],
            Direction.LATER: [Span.ALL, Span.SO_FAR],
        }
        return {
            f"{name}_{frame.name.lower()}": Fold(F.sum, value, frame)
            for frame in frames[self]
        }

    def total(self, name: str) -> Column:
        """Return the sum of a non-negative value over the sessions in this direction."""
        if self is Direction.LATER:
            return F.greatest(F.col(f"{name}_all") - F.col(f"{name}_so_far"), F.lit(0))
        return F.col(f"{name}_before" if self is Direction.EARLIER else f"{name}_all")


@dataclass(frozen=True)
class RedistributionRule:
    """Redistributes the share of sessions on ``channels`` to other sessions whose share meets the threshold."""

    direction: Direction
    receive_threshold: float
    channels: tuple[str, ...]

    def gives(self) -> Column:
        return F.col("channel_name").isin(*self.channels)

    def receives(self, share_column: str) -> Column:
        if self.receive_threshold <= 0:
            return ~self.gives()
        return (
            ~self.gives()
            & (F.col(share_column) > 0)
            & (round_float_noise(share_column) >= self.receive_threshold)
        )


def load_rules(
    rules: DataFrame, rule_set: str = DEFAULT_RULE_SET
) -> dict[str, RedistributionRule]:
    """Load one rule set from the ``redistribution_rules`` table, keyed by phase."""
    rows = rules.filter(F.col("rule_set") == rule_set).take(len(PHASES) + 1)
    if sorted(row.phase for row in rows) != sorted(PHASES):
        raise ValueError(
            f"rule set {rule_set!r} must have exactly one rule for each of {', '.join(PHASES)}"
        )
    return {
        row.phase: RedistributionRule(
            Direction(row.direction),
            row.receive_threshold,
            tuple(
                label
                for label in row.redistribution_channel_labels
                if label is not None
            ),
        )
        for row in sorted(rows, key=lambda row: PHASES.index(row.phase))
    }


def get_known_channels(rules: DataFrame) -> list[str]:
    """Return the shop's known channel labels, sorted, as listed in the default initializer rule."""
    return sorted(set(load_rules(rules)["initializer"].channels))


def count_phase_journeys(training_df: DataFrame) -> dict[str, int]:
    """Count the converting training journeys that include each phase. All of them include the initializer phase."""
    converted = training_df.filter(
        F.isnotnull("conversion_id") & is_flag_set("conversion")
    )
    journeys = converted.groupBy("conversion_id").agg(
        F.bool_or(is_flag_set("holder_engagement")).alias("held"),
        F.bool_or(is_flag_set("closer_engagement")).alias("closed"),
    )
    [counts] = journeys.agg(
        F.count("*"), F.count_if("held"), F.count_if("closed")
    ).collect()
    return dict(zip(PHASES, counts))


def phase_weights(journey_counts: Mapping[str, int]) -> dict[str, float]:
    """Return weights proportional to the journey counts, or uniform weights if all counts are zero."""
    total = sum(journey_counts.values())
    return {
        phase: count / total if total else 1 / len(journey_counts)
        for phase, count in journey_counts.items()
    }


def _score(phase: str) -> Column:
    interaction_weight = F.when(
        is_flag_set("impression_interaction"), IMPRESSION_WEIGHT
    ).otherwise(1.0)
    if phase == "initializer":
        return interaction_weight / F.col("position")
    if phase == "holder":
        return F.when(is_flag_set("holder_engagement"), interaction_weight).otherwise(
            0.0
        )
    position_from_end = F.col("journey_length") - F.col("position") + 1
    return F.when(
        is_flag_set("closer_engagement"), interaction_weight / position_from_end
    ).otherwise(0.0)


def with_phase_shares(
    journeys: OrderedGroups, phases: Sequence[str] = PHASES
) -> OrderedGroups:
    """Add ``<phase>_share`` to numbered journeys. Shares are 0 if the phase's total score is 0."""
    scored = journeys.with_columns(
        **{f"{phase}_score": _score(phase) for phase in phases}
    )
    with_totals = scored.fold(
        **{f"{phase}_total": Fold(F.sum, f"{phase}_score") for phase in phases}
    )
    return with_totals.with_columns(
        **{
            f"{phase}_share": coalesce_zero(
                F.try_divide(f"{phase}_score", f"{phase}_total")
            )
            for phase in phases
        }
    )


def redistribute(
    journeys: OrderedGroups, rules: Mapping[str, RedistributionRule]
) -> OrderedGroups:
    """Add ``<phase>_credit``: the phase's share after applying its redistribution rule once.

    A donor splits its share equally among the receivers in the rule's direction, or keeps it if there are
    none. Donors are never joined to receivers: one running sum counts each donor's receivers, and a second
    sums the portions allocated to each receiver.
    """
    role_flags = {}
    receiver_counts = {}
    portion_sums = {}
    credit = {}
    for phase, rule in rules.items():
        share, is_donor, is_receiver = (
            F.col(f"{phase}_{suffix}") for suffix in ("share", "gives", "receives")
        )
        role_flags |= {
            f"{phase}_gives": rule.gives(),
            f"{phase}_receives": rule.receives(f"{phase}_share"),
        }

        receiver_counts |= rule.direction.folds(
            f"{phase}_receivers", is_receiver.cast("int")
        )
        num_receivers = rule.direction.total(f"{phase}_receivers")
        portion = F.when(is_donor, F.try_divide(share, num_receivers))

        portion_sums |= rule.direction.opposite.folds(f"{phase}_portions", portion)
        received_share = rule.direction.opposite.total(f"{phase}_portions")
        retained_share = F.when(is_donor & (num_receivers > 0), 0.0).otherwise(share)
        credit[f"{phase}_credit"] = F.when(
            is_receiver, share + received_share
        ).otherwise(retained_share)
    return (
        journeys.with_columns(**role_flags)
        .fold(**receiver_counts)
        .fold(**portion_sums)
        .with_columns(**credit)
    )


@dataclass(frozen=True)
class PhaseModel:
    """An attribution model with a weight and a redistribution rule for each phase."""

    weights: Mapping[str, float]
    rules: Mapping[str, RedistributionRule]

    @property
    def fingerprint(self) -> str:
        """A short hash of the weights and rules that distinguishes models that score differently."""
        settings = [
            (self.weights[phase], *astuple(self.rules[phase])) for phase in PHASES
        ]
        return hashlib.sha256(json.dumps(settings).encode()).hexdigest()[:16]

    def score(
        self,
        sessions: DataFrame,
        conversions: DataFrame,
        *columns: str,
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Score every conversion's full journey, returning ``conv_id``, ``session_id``, ``ihc`` and ``columns``."""
        journeys = build_numbered_journeys(
            sessions, conversions, *MODEL_INPUTS, *columns, hot=hot
        ).stored("position")
        credited = redistribute(with_phase_shares(journeys), self.rules).rows()
        weighted_credit = sum(
            F.col(f"{phase}_credit") * self.weights[phase] for phase in PHASES
        )
        active_weight = sum(
            F.when(F.col(f"{phase}_total") > 0, self.weights[phase]).otherwise(0.0)
            for phase in PHASES
        )
        return credited.select(
            "conv_id",
            "session_id",
            (weighted_credit / active_weight).alias("ihc"),
            *columns,
        )
