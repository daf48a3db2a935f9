"""A plain-Python reference for frequent itemsets, rules and matching.

Itemsets are enumerated depth first over basket-id sets (each extension intersects
the sets of the items it holds), which is exact and simple enough to trust.
"""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

_WS = re.compile(r"[ \t\n\x0b\f\r]+")


def item_key(item):
    if item is None:
        return None
    key = _WS.sub(" ", item).strip(" ").lower()
    return key or None


def baskets_from_lines(path: str, id_col: str = "trx_id") -> dict[int, frozenset]:
    table = pq.read_table(path, columns=[id_col, "item"]).to_pydict()
    out: dict[int, set] = {}
    for bid, item in zip(table[id_col], table["item"]):
        keys = out.setdefault(bid, set())
        k = item_key(item)
        if k is not None:
            keys.add(k)
    return {b: frozenset(v) for b, v in out.items()}


def frequent_itemsets(baskets: dict, support: float, max_len: int | None = None) -> dict[frozenset, int]:
    n = len(baskets)
    min_count = math.ceil(support * n)
    tids: dict[str, set] = {}
    for bid, items in baskets.items():
        for it in items:
            tids.setdefault(it, set()).add(bid)
    singles = sorted((it, t) for it, t in tids.items() if len(t) >= min_count)
    found: dict[frozenset, int] = {}

    def grow(prefix: tuple, prefix_tids: set, candidates: list):
        for i, (it, t) in enumerate(candidates):
            joint = prefix_tids & t if prefix else t
            if len(joint) < min_count:
                continue
            items = prefix + (it,)
            found[frozenset(items)] = len(joint)
            if max_len is None or len(items) < max_len:
                grow(items, joint, candidates[i + 1:])

    grow((), set(), singles)
    return found


def rules(sets: dict[frozenset, int], n: int, confidence: float, empty_antecedent: bool = False):
    """{(antecedent tuple, consequent): (support, confidence, lift, count)}"""
    out = {}
    for s, joint in sets.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            conf = joint / sets[x]
            if conf >= confidence:
                out[(tuple(sorted(x)), y)] = (joint / n, conf, conf * n / sets[frozenset([y])], joint)
    if empty_antecedent:
        for s, c in sets.items():
            if len(s) == 1 and c / n >= confidence:
                (y,) = s
                out[((), y)] = (c / n, c / n, 1.0, c)
    return out


def label(items) -> str:
    return "{" + ",".join(sorted(items)) + "}"
