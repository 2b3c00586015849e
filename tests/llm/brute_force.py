"""Brute-force reference implementations that share no code with the operators under test."""

import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest


def find_duplicate_ranges(
    docs: list[tuple], window_size: int
) -> list[list[tuple[int, int]]]:
    """For each (id, text) pair, return the maximal byte ranges covered by windows that also occur under a lower id."""
    encoded = [
        (doc_id, b"" if doc_id is None else (text or "").encode())
        for doc_id, text in docs
    ]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in encoded:
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            min_id_by_window[window] = min(min_id_by_window.get(window, doc_id), doc_id)
    results = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if min_id_by_window[data[start : start + window_size]] < doc_id:
                duplicate_mask[start : start + window_size] = b"x" * window_size
        results.append([match.span() for match in re.finditer(b"x+", duplicate_mask)])
    return results


def remove_byte_ranges(text: str | None, ranges: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(ranges):
        del data[start:end]
    return bytes(data)


def simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)),
        2,
    )


def smallest_reachable(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (left, right)
        for (left, a), (right, b) in pairs
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return smallest_reachable(list(fingerprints), edges)


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        doubled = [2 * digit - 9 * (digit > 4) for digit in get_digits(value)[-2::-2]]
        return (
            16 <= len(get_digits(value)) <= 19
            and sum(get_digits(value)[::-2] + doubled) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(float, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *m.span())
        for kind, pattern, is_valid in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def find_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def leaks(
    text: str, items: list[tuple[int, str]], threshold: float = 0.8
) -> list[tuple[int, float, int]]:
    """Return (item id, similarity, word offset) for each leaked item's best match, checking every word offset."""

    def compute_shingle_weights(words: list[str], size: int) -> Counter:
        weights = Counter()
        for shingle in zip(*(words[offset:] for offset in range(size))):
            weights[shingle] += sum(map(len, shingle))
        return weights

    matches = []
    words = re.findall(r"[^\W_]+", text.casefold())
    for item_id, item in items:
        item_words = re.findall(r"[^\W_]+", item.casefold())
        size = min(len(item_words), 5)
        item_weights = compute_shingle_weights(item_words, size)
        overlaps = [
            (
                item_weights
                & compute_shingle_weights(words[start : start + len(item_words)], size)
            ).total()
            for start in range(len(words) + 1)
        ]
        if max(overlaps) / item_weights.total() >= threshold:
            matches.append(
                (
                    item_id,
                    max(overlaps) / item_weights.total(),
                    overlaps.index(max(overlaps)),
                )
            )
    return sorted(matches)
