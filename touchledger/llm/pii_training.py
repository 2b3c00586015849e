"""Train the PII tagger on labelled spans.

Labels come from annotators or, when none are available, from the regex patterns. In both cases, examples are
augmented with other common formats and nearby non-PII numbers so that the tagger generalises beyond its labels.
"""

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchledger.llm import lstm_crf
from touchledger.llm.batches import map_texts, configure_workers
from touchledger.llm.corpus import text_or_empty
from touchledger.llm.pii import (
    NUM_SYMBOLS,
    NUM_TAGS,
    WINDOW,
    PiiTagger,
    begin_tag_id,
    encode_texts,
)
from touchledger.llm.pii_patterns import PII_KINDS, base_spans, extract_digits
from touchledger.llm.spans import SPANS_TYPE
from touchledger.llm.training import Adam
from touchledger.scratch import materialize

_EMBEDDING_DIM = 7
_HIDDEN_UNITS = 8
_WINDOWS_PER_STEP = 24
_SHORT_WINDOW = 64
_LEARNING_RATE = 0.04
_NON_PII_NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "##.##",
    "#.#.#",
    "####-##-##",
    "##:##",
    "(####)",
    "##%",
)


class Example(NamedTuple):
    """A PII value with its left and right context. Negative examples have no kind and an empty value."""

    kind: str | None
    before: str
    value: str
    after: str


_EXAMPLE_SCHEMA = pa.schema(dict.fromkeys(Example._fields, pa.string()))


def label_with_patterns(
    docs: DataFrame, sample_size: int = 8000, seed: int = 0
) -> DataFrame:
    """Sample about ``sample_size`` documents by hash and add their base spans as labels in ``spans``."""
    modulus = -(-docs.count() // sample_size) or 1
    sampled = docs.select("doc_id", "text").where(
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(modulus)) == 0
    )
    return sampled.withColumn(
        "spans",
        map_texts(sampled, lambda texts: list(map(base_spans, texts)), SPANS_TYPE),
    )


def fit_tagger(
    labelled: DataFrame, max_examples: int = 10_000, steps: int = 300, seed: int = 0
) -> PiiTagger:
    """Train a tagger on rows with ``text`` and ``spans``, where each span has a ``kind``, ``start`` and ``end``.

    Samples at most ``max_examples`` examples by hash and collects them to the driver. Each is up to three windows
    long and is either a span with its context or a negative example from a row without spans. If there are no
    spans at all, the tagger predicts none.
    """
    return train_tagger(_sample_examples(labelled, max_examples, seed), steps, seed)


def train_tagger(examples: list[Example], steps: int, seed: int) -> PiiTagger:
    weights = lstm_crf.initial_weights(
        NUM_SYMBOLS,
        NUM_TAGS,
        _EMBEDDING_DIM,
        _HIDDEN_UNITS,
        np.random.default_rng(seed),
    )
    if not any(example.kind for example in examples):
        return PiiTagger(weights | {"emission": np.zeros_like(weights["emission"])})
    groups = [
        group
        for kind in (None, *PII_KINDS)
        if (group := [example for example in examples if example.kind == kind])
    ]
    rng = random.Random(seed)
    optimiser = Adam(weights)
    for step in range(steps):
        # Short windows are a cheap way to learn the formats; full windows prevent hidden state drift on longer text.
        size = WINDOW if step % 6 == 5 else _SHORT_WINDOW
        batch = [rng.choice(rng.choice(groups)) for _ in range(_WINDOWS_PER_STEP)]
        symbols, tags = np.stack(
            [
                _sample_window(_augment_example(example, rng), size, rng)
                for example in batch
            ],
            axis=2,
        )
        optimiser.step(
            lstm_crf.loss_and_gradients(weights, symbols, tags)[1],
            _LEARNING_RATE * min(1, 3 - 3 * step / steps),
        )
    return PiiTagger(weights)


def _sample_examples(
    labelled: DataFrame, max_examples: int, seed: int
) -> list[Example]:
    configure_workers(labelled.sparkSession)
    rows = labelled.select(F.make_valid_utf8(text_or_empty()).alias("text"), "spans")
    examples = rows.mapInArrow(
        _extract_example_batches, from_arrow_schema(_EXAMPLE_SCHEMA)
    )
    sampled = materialize(
        examples.orderBy(F.xxhash64(*Example._fields, F.lit(seed))).limit(max_examples)
    )
    return sorted((Example(*row) for row in sampled.collect()), key=repr)


def _extract_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = [
            example._asdict()
            for row in batch.to_pylist()
            for example in _extract_examples(**row)
        ]
        yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_SCHEMA)


def _extract_examples(text: str, spans: list[dict] | None) -> Iterator[Example]:
    """Yield examples with context truncated at neighbouring spans, which would otherwise be labelled as non-PII."""
    bounds = sorted((span["start"], span["end"], span["kind"]) for span in spans or [])
    bounds = [
        (0, 0, None),
        *(bounds or [(len(text) // 2, len(text) // 2, None)]),
        (len(text), len(text), None),
    ]
    for (_, prev_end, _), (start, end, kind), (next_start, _, _) in zip(
        bounds, bounds[1:], bounds[2:]
    ):
        if kind is None or kind in PII_KINDS and 0 < end - start <= WINDOW:
            before = text[max(prev_end, start - WINDOW) : start]
            after = text[end : min(next_start, end + WINDOW)]
            yield Example(kind, before, text[start:end], after)


def _augment_example(example: Example, rng: random.Random) -> Example:
    kind, before, value, after = example
    if kind and rng.random() < 0.6:
        value = _randomise_format(kind, value, rng)
    number = rng.choice(_NON_PII_NUMBER_FORMATS).replace("#", "0")
    if not kind or rng.random() < 0.2:
        words = after.split(" ")
        words.insert(rng.randint(2, 4) if kind else 1, number)
        after = " ".join(words)
    if rng.random() < 0.3:
        opening, closing = rng.choice(
            [("", "."), ("", ","), ("", ";"), ("(", ")"), ("<", ">"), (": ", ""), '""']
        )
        before, after = before + opening, closing + after
    return Example(
        kind, before * (rng.random() < 0.95), value, after * (rng.random() < 0.9)
    )


def _randomise_format(kind: str, value: str, rng: random.Random) -> str:
    digits = extract_digits(value)
    if kind == "email":
        local_part, _, domain = (
            re.sub(r"\.?[0-9]+", "", value) if rng.random() < 0.7 else value
        ).partition("@")
        domain = domain.split(".", rng.randrange(max(domain.count("."), 1)))[-1]
        local_part = rng.choice(
            [
                local_part,
                local_part,
                f"{local_part}.{local_part}",
                f"{local_part}_{local_part}",
            ]
        )
        at, dot = rng.choice(
            [
                ("@", "."),
                ("[at]", "."),
                ("(at)", "."),
                (" [at] ", "."),
                (" [at] ", " [dot] "),
            ]
        )
        return local_part + at + domain.replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice([".", "[.]"]))
    if kind == "card":
        return _format_digit_groups(
            digits, rng.choice([(4, 4, 4, 4), (4, 6, 5)]), rng.choice(["", " ", "-"])
        )
    national_number = value.partition(" ")[2] or digits
    return rng.choice(
        [national_number, _format_digit_groups(digits, (3, 3, 4), rng.choice(" .-"))]
    )


def _format_digit_groups(digits: str, sizes: tuple[int, ...], separator: str) -> str:
    return separator.join("{}" * size for size in sizes).format(
        *digits.zfill(sum(sizes))
    )


def _sample_window(example: Example, size: int, rng: random.Random) -> np.ndarray:
    """Return the symbols and tags of a window containing all or part of the example's value at a random offset."""
    symbols, _ = encode_texts([example.before + example.value + example.after])
    symbols_and_tags = np.zeros((2, len(symbols) + size), np.int64)
    symbols_and_tags[0, : len(symbols)] = symbols
    start = len(example.before)
    length = len(example.value)
    if example.kind:
        symbols_and_tags[1, start : start + length] = begin_tag_id(example.kind) + 1
        symbols_and_tags[1, start] -= 1
    window_start = max(start - rng.randint(-2, max(size - length, 0) + 2), 0)
    return symbols_and_tags[:, min(window_start, len(symbols)) :][:, :size]
