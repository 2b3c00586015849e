"""Sensitive text spans and their redaction."""

from bisect import bisect_right
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.llm.batches import configure_workers

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"


class Span(NamedTuple):
    """A half-open range of code points, ``[start, end)``. A ``base`` span is a match of a fixed regex pattern."""

    kind: str
    start: int
    end: int
    base: bool = False


def filter_uncovered_spans(
    candidates: Iterable[Span], base_spans: Iterable[Span]
) -> list[Span]:
    """Return the candidate spans that are not fully contained in a base span."""
    base_bounds = sorted((span.start, span.end) for span in base_spans)
    starts = [start for start, _ in base_bounds]
    max_ends = list(accumulate((end for _, end in base_bounds), max, initial=0))
    return [
        span
        for span in candidates
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]


def redact(scanned: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``, and drop ``spans``.

    Overlapping spans merge into one placeholder with the first span's kind. Null text and text without spans are unchanged.
    """
    configure_workers(scanned.sparkSession)

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_redact_text, texts.to_pylist(), spans.to_pylist())), pa.string()
        )

    return scanned.withColumn(
        "text", F.arrow_udf(redact_batch, "string")("text", "spans")
    ).drop("spans")


def _redact_text(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
