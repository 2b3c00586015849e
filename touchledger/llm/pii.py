"""Detect PII in full texts using regex patterns, plus a character-level BiLSTM-CRF for values they miss.

The tagger scans every character using overlapping windows. Each window is decoded independently, and each text's
spans are then resolved into one non-overlapping set. The tagger is trained by ``pii_training``.
"""

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from string import punctuation

import numpy as np
from pyspark.sql import DataFrame

from touchledger.llm import lstm_crf
from touchledger.llm.batches import map_texts, sliding_windows, window_values
from touchledger.llm.pii_patterns import PII_KINDS, base_spans, is_plausible
from touchledger.llm.spans import SPANS_TYPE, Span, filter_uncovered_spans
from touchledger.llm.training import Weights
from touchledger.llm.words import (
    BMP_SIZE,
    CharClass,
    to_code_points,
    classify_code_points,
)

WINDOW = 192
STRIDE = 152
# One symbol for padding, one per character class and one per ASCII punctuation mark.
NUM_SYMBOLS = 1 + len(CharClass) + len(punctuation)
# BIO scheme: the background (O) tag, plus a begin and an inside tag for each PII kind.
NUM_TAGS = 1 + 2 * len(PII_KINDS)

_MARGIN = (WINDOW - STRIDE) // 2
_WINDOWS_PER_BATCH = 512


def encode_texts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's input symbols for the concatenated texts, along with the text offsets.

    Letters and digits are encoded by character class, so the model cannot memorise or leak names and numbers.
    """
    code_points, offsets = to_code_points(texts)
    return _build_symbol_table().take(code_points, mode="clip"), offsets


def begin_tag_id(kind: str) -> int:
    return 1 + 2 * PII_KINDS.index(kind)


@cache
def _build_symbol_table() -> np.ndarray:
    table = classify_code_points(np.arange(BMP_SIZE)) + 1
    table[list(punctuation.encode())] = np.arange(
        NUM_SYMBOLS - len(punctuation), NUM_SYMBOLS
    )
    return table


@dataclass(frozen=True)
class PiiTagger:
    weights: Weights

    def scan(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``, sorted by kind and start: all regex spans, plus the predicted spans they do not cover.

        Preserves all rows and requires no shuffle. A null or empty text has no spans.
        """
        return docs.withColumn("spans", map_texts(docs, self.spans, SPANS_TYPE))

    def spans(self, texts: list[str]) -> list[list[Span]]:
        results = []
        for text, predicted_spans in zip(texts, self.tag(texts)):
            regex_spans = base_spans(text)
            extra_spans = [
                span
                for span in filter_uncovered_spans(predicted_spans, regex_spans)
                if is_plausible(span, text)
            ]
            results.append(
                sorted(
                    regex_spans + extra_spans,
                    key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end),
                )
            )
        return results

    def tag(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans predicted by the model alone for each text."""
        symbols, offsets = encode_texts(texts)
        text_ids, starts, lengths = sliding_windows(offsets, WINDOW, STRIDE)
        candidates: list[list[Span]] = [[] for _ in texts]
        for batch_start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            tags = lstm_crf.decode(
                self.weights,
                window_values(symbols, starts[batch], lengths[batch], WINDOW),
            )
            for window in np.flatnonzero(tags.any(axis=0)):
                text_id = text_ids[batch_start + window]
                window_start = int(starts[batch_start + window] - offsets[text_id])
                candidates[text_id] += _decode_window_spans(
                    tags[:, window], window_start, len(texts[text_id])
                )
        return [resolve_overlapping_spans(text_spans) for text_spans in candidates]


def _decode_window_spans(
    tags: np.ndarray, window_start: int, text_length: int
) -> Iterator[Span]:
    """Yield a window's spans, skipping those entirely within a margin, where the adjacent window has more context."""
    tags = tags[: text_length - window_start].astype(np.int64)
    kinds = (tags + 1) // 2
    boundaries = [
        *np.flatnonzero((tags % 2 == 1) | (np.diff(kinds, prepend=0) != 0)).tolist(),
        len(tags),
    ]
    low = _MARGIN if window_start else 0
    high = WINDOW - _MARGIN if window_start + WINDOW <= text_length else WINDOW
    for start, end in zip(boundaries, boundaries[1:]):
        if kinds[start] and end > low and start < high:
            yield Span(
                PII_KINDS[kinds[start] - 1], window_start + start, window_start + end
            )


def resolve_overlapping_spans(candidates: list[Span]) -> list[Span]:
    """Merge overlapping spans of the same kind, then select the non-overlapping set covering the most characters."""
    merged: list[Span] = []
    for span in sorted(candidates):
        if merged and merged[-1].kind == span.kind and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    merged.sort(key=lambda span: span.end)
    ends = [span.end for span in merged]
    max_coverage = [0]
    for span in merged:
        max_coverage.append(
            max(
                max_coverage[-1],
                max_coverage[bisect_right(ends, span.start)] + span.end - span.start,
            )
        )
    selected, remaining = [], len(merged)
    while remaining:
        if max_coverage[remaining] == max_coverage[remaining - 1]:
            remaining -= 1
        else:
            selected.append(merged[remaining - 1])
            remaining = bisect_right(ends, selected[-1].start)
    return selected[::-1]
