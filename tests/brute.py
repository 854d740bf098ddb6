"""Plain-Python statements of the recommender, used as brute-force checks."""

from __future__ import annotations

import math
from collections import defaultdict


def q_of(shared: int, da: int, db: int) -> int:
    return math.floor(shared / math.sqrt(float(da * db)) * 1e9 + 0.5)


def cosine(pairs: set[tuple[str, str]], by_first: bool = True) -> dict[tuple[str, str], tuple[int, int]]:
    """(a, b) -> (shared, q) over entities (first element if by_first)."""
    held = defaultdict(set)
    for u, s in pairs:
        a, f = (u, s) if by_first else (s, u)
        held[a].add(f)
    out = {}
    for a, fa in held.items():
        for b, fb in held.items():
            sh = len(fa & fb)
            if sh:
                out[(a, b)] = (sh, q_of(sh, len(fa), len(fb)))
    return out


def top_lists(sim: dict[tuple[str, str], tuple[int, int]], k: int, include_self: bool = True) -> dict[str, list[tuple[str, int]]]:
    per = defaultdict(list)
    for (a, b), (_, q) in sim.items():
        if include_self or a != b:
            per[a].append((b, q))
    return {a: sorted(v, key=lambda t: (-t[1], t[0].encode("utf-8")))[:k] for a, v in per.items()}


def user_based(train: set[tuple[str, str]], nbrs: dict[str, list[tuple[str, int]]], n: int) -> dict[str, list[tuple[str, int]]]:
    hist = defaultdict(set)
    for u, s in train:
        hist[u].add(s)
    out = {}
    for u, lst in nbrs.items():
        score = defaultdict(int)
        for v, q in lst:
            for s in hist[v]:
                if s not in hist[u]:
                    score[s] += q
        if score:
            out[u] = sorted(score.items(), key=lambda t: (-t[1], t[0].encode("utf-8")))[:n]
    return out


def item_based(train: set[tuple[str, str]], nbrs: dict[str, list[tuple[str, int]]], n: int) -> dict[str, list[tuple[str, int]]]:
    hist = defaultdict(set)
    for u, s in train:
        hist[u].add(s)
    out = {}
    for u, songs in hist.items():
        score = defaultdict(int)
        for i in songs:
            for j, q in nbrs.get(i, []):
                if j not in songs:
                    score[j] += q
        if score:
            out[u] = sorted(score.items(), key=lambda t: (-t[1], t[0].encode("utf-8")))[:n]
    return out
