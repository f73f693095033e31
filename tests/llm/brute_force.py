"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from itertools import combinations


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def shingles(text: str | None, width: int) -> set:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(rows, width: int) -> list[tuple]:
    """Return `(doc_id, n_shingles, component_id, kept)` for each document using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}

    def is_similar(left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return intersection_size > 0 and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    component_ids = connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ],
    )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]
