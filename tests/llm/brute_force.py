"""Brute-force reference implementations used to verify the corpus operators."""

import math
import re
import string
import struct
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER_ASCII))


def license_words(text: str | None) -> list[str]:
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words(text)
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def find_connected_components(
    texts: dict[int, str | None], threshold_pct: int = 75
) -> dict[int, int]:
    """Map each ID to the smallest in its component, checking Jaccard similarity for all pairs that share a shingle."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    parent = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id: int) -> int:
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (left, right), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= threshold_pct * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            min_root, max_root = sorted([find_root(left), find_root(right)])
            parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in texts}


def compute_source_targets(
    sizes: dict, weights: dict, max_copies: int = 3, fraction: float = 1.0
) -> dict:
    """Allocate the word budget by weight, capping sources and redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped
        }
        budget = fraction * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: max_copies * sizes[source]
            for source in uncapped_weights
            if targets[source] > max_copies * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def compute_unigram_scores(
    train_texts: Sequence[str | None], texts: Sequence[str | None]
) -> list[tuple[int, int, int, float]]:
    """Return (token count, in-vocabulary count, training token count, add-one smoothed log10 probability) per text."""
    counts = Counter(token for text in train_texts for token in [*words(text), None])
    total, scores = counts.total(), []
    for tokens in ([*words(text), None] for text in texts):
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        scores.append(
            (len(tokens), sum(token in counts for token in tokens), total, score)
        )
    return scores


def apply_bpe_merges(
    symbols: list[int], merges: Sequence[tuple[int, int, int]]
) -> list[int]:
    """Repeatedly apply the leftmost lowest-rank merge, rescanning the whole word on each iteration."""
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        symbols = [*symbols[:pos], merges[rank][2], *symbols[pos + 2 :]]
    return symbols
