"""Mining, rules and matching checked against a plain-Python enumeration at scale 0.01."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lodestar.operators import rules as R
from lodestar.operators.backtest import backtest
from lodestar.operators.mining import grow_itemsets
from lodestar.operators.rules import containment_matches
from lodestar.plans import baskets as plans
from tests import rules_reference as ref


def close(a: float, b: float) -> bool:
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.fixture(scope="module")
def till(sf001):
    return ref.baskets_from_lines(os.path.join(sf001, "basket_lines.parquet"))


def test_frequent_itemsets(spark, sf001, till):
    want = ref.frequent_itemsets(till, 0.01)
    got = {frozenset(r["items"]): r["freq"] for r in plans.frequent_itemsets(spark, sf001).collect()}
    assert got == want
    assert any(len(s) == 3 for s in want)


def test_itemsets_stop_at_a_length(spark):
    """A basket of 40 items at a count of one has 10 million subsets of 1 to 8 items; those of 1 to 2 are few."""
    rng = random.Random(6)
    rows = [(i, sorted(rng.sample("abcdefgh", rng.randint(0, 6)))) for i in range(200)]
    for size in (1, 2, 3, 8):
        got = {frozenset(r["items"]): r["freq"] for r in grow_itemsets(spark.createDataFrame(rows, "id int, items array<string>"), 12, size).collect()}
        assert got == ref.frequent_itemsets({i: frozenset(x) for i, x in rows}, 0.06, max_len=size)
    wide = spark.createDataFrame([(0, [f"item {i:02}" for i in range(40)])], "id int, items array<string>")
    assert grow_itemsets(wide, 1, 2).count() == 40 + 40 * 39 // 2
    assert grow_itemsets(wide.where("id > 0"), 1, 2).count() == 0


def test_length_profile(spark, sf001, till):
    want = []
    for support, confidence, shortest, longest in plans.PROFILED_SETTINGS:
        sets = ref.frequent_itemsets(till, support, max_len=longest)
        rules = ref.rules(sets, len(till), confidence, empty_antecedent=shortest == 1)
        sizes, lengths = Counter(map(len, sets)), Counter(len(x) + 1 for x, _ in rules)
        want += [(support, k, sizes[k], lengths[k]) for k in sizes]
    assert sorted(map(tuple, plans.rule_length_profile(spark, sf001).collect())) == sorted(want)


def test_association_rules(spark, sf001, till):
    want = ref.rules(ref.frequent_itemsets(till, 0.01), len(till), 0.01)
    rows = plans.association_rules(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        assert list(r["antecedent"]) == sorted(r["antecedent"])
        s, c, lift, _ = want[(tuple(r["antecedent"]), r["consequent"][0])]
        assert close(r["support"], s) and close(r["confidence"], c) and close(r["lift"], lift)


def test_readable_rules(spark, sf001, till):
    n = len(till)
    want = ref.rules(ref.frequent_itemsets(till, 0.001, max_len=10), n, 0.8, empty_antecedent=True)
    rows = plans.grocery_apriori_rules(spark, sf001).collect()
    assert len(rows) == len(want) > 0
    by_label = {(ref.label(x), "{" + y + "}"): v for (x, y), v in want.items()}
    for r in rows:
        s, c, lift, count = by_label[(r["LHS"], r["RHS"])]
        assert r["count"] == count
        assert close(r["support"], s) and close(r["confidence"], c) and close(r["lift"], lift)


def test_flat_rules_and_network(spark, sf001, till):
    want = ref.rules(ref.frequent_itemsets(till, 0.01), len(till), 0.01)
    flat = sorted(
        ((tuple(x[:2]) + (None,) * (2 - len(x[:2])) + (y, round(v[1], 9))) for (x, y), v in want.items()),
        key=repr,
    )
    got = sorted(
        ((r["LHSitem0"], r["LHSitem1"], r["RHSitem0"], round(r["confidence"], 9))
         for r in plans.grocery_rules_flat(spark, sf001).collect()),
        key=repr,
    )
    assert got == flat
    edges = sorted((a, y, c) for a, _, y, c in flat if c > 0.2)
    got_edges = sorted(
        (r["from"], r["to"], round(r["confidence"], 9)) for r in plans.rule_network_edges(spark, sf001).collect()
    )
    assert got_edges == edges
    nodes = [r["id"] for r in plans.rule_network_nodes(spark, sf001).collect()]
    assert nodes == sorted({e[0] for e in edges} | {e[1] for e in edges})


def test_basket_predictions(spark, sf001, till):
    want_rules = ref.rules(ref.frequent_itemsets(till, 0.01), len(till), 0.01)
    rows = {r["trx_id"]: r for r in plans.basket_rule_predictions(spark, sf001).collect()}
    assert set(rows) == set(till)
    for bid, items in till.items():
        pred = sorted({y for (x, y) in want_rules if set(x) <= items and y not in items})
        assert list(rows[bid]["items"]) == sorted(items)
        assert list(rows[bid]["prediction"]) == pred


def test_shopper_matching_and_recommendations(spark, sf001, till):
    n = len(till)
    readable = ref.rules(ref.frequent_itemsets(till, 0.001, max_len=10), n, 0.8, empty_antecedent=True)
    shoppers = ref.baskets_from_lines(os.path.join(sf001, "shopper_baskets.parquet"), id_col="shopper_id")
    matches = set()
    best: dict[tuple, tuple] = {}
    for sid, items in shoppers.items():
        for (x, y), (_, conf, lift, _) in readable.items():
            if set(x) <= items:
                matches.add((sid, ref.label(x), "{" + y + "}", y in items))
                if y not in items:
                    cur = best.get((sid, y))
                    if cur is None or (lift, conf) > cur:
                        best[(sid, y)] = (lift, conf)
    got = {(r["shopper_id"], r["LHS"], r["RHS"], r["held"])
           for r in plans.rule_containment_matches(spark, sf001).collect()}
    assert got == matches and matches
    recs = plans.shopper_recommendations(spark, sf001).collect()
    assert {(r["shopper_id"], r["item"]) for r in recs} == set(best)
    for sid in {s for s, _ in best}:
        mine = sorted(((-v[0], -v[1], y) for (s, y), v in best.items() if s == sid))
        ranked = sorted((r["rank"], r["item"]) for r in recs if r["shopper_id"] == sid)
        assert [y for _, y in ranked] == [y for _, _, y in mine]


def test_top_rules_scatter_and_graph(spark, sf001, till):
    n = len(till)
    readable = ref.rules(ref.frequent_itemsets(till, 0.001, max_len=10), n, 0.8, empty_antecedent=True)
    labelled = [(ref.label(x), "{" + y + "}", v) for (x, y), v in readable.items()]
    top = sorted(labelled, key=lambda t: (-t[2][0], t[0], t[1]))[:10]
    got = plans.top_rules_by_support(spark, sf001).orderBy("rank").collect()
    assert [(r["LHS"], r["RHS"]) for r in got] == [(a, b) for a, b, _ in top]
    by_lift = sorted(labelled, key=lambda t: (-round(t[2][2], 10), t[0], t[1]))
    scatter = {(r["LHS"], r["RHS"]) for r in plans.rule_scatter_data(spark, sf001).collect()}
    assert scatter == {(a, b) for a, b, _ in by_lift[:2000]}
    graph = plans.item_rule_graph(spark, sf001).collect()
    assert {r["rule_rank"] for r in graph} == set(range(1, 51))
    assert sum(1 for r in graph if r["kind"] == "rhs") == 50


def test_rule_tables(spark, sf001, till):
    n = len(till)
    readable = ref.rules(ref.frequent_itemsets(till, 0.001, max_len=10), n, 0.8, empty_antecedent=True)
    rules = plans.readable_rules(spark, sf001)
    orders = {(r["LHS"], r["RHS"]): r["rule_order"] for r in plans.rule_two_key_data(spark, sf001, rules=rules).collect()}
    assert orders == {(ref.label(x), "{" + y + "}"): len(x) + 1 for x, y in readable}
    # Two products that rules hold, one on each side, in other spellings.
    x, y = min((x, y) for x, y in readable if x)
    products = [f"  {x[0].upper()} ", y.title()]
    got = {(r["LHS"], r["RHS"]) for r in plans.rules_with_items(spark, sf001, products, rules=rules).collect()}
    assert got == {(ref.label(a), "{" + b + "}") for a, b in readable if {x[0], y} & {*a, b}}
    assert 0 < len(got) < len(readable)


def test_separated_columns(spark, sf001, till):
    want = ref.rules(ref.frequent_itemsets(till, 0.01), len(till), 0.01)
    got = {(r["LHS1"], r["LHS2"], r["consequent_1"]) for r in plans.rules_separated_columns(spark, sf001).collect()}
    assert got == {((*x, None)[0], (*x, None)[1], y) for x, y in want}


def test_nonredundant_rules(spark, sf001, till):
    sets = ref.frequent_itemsets(till, 0.001, max_len=10)
    readable = ref.rules(sets, len(till), 0.8, empty_antecedent=True)
    held = lambda x: sets[frozenset(x)] if x else len(till)
    kept = set()
    for (x, y), v in readable.items():
        smaller = (z for k in range(len(x)) for z in itertools.combinations(x, k) if (z, y) in readable)
        if not any(readable[z, y][3] * held(x) >= v[3] * held(z) for z in smaller):
            kept.add((ref.label(x), "{" + y + "}"))
    got = [(r["LHS"], r["RHS"]) for r in plans.nonredundant_rules(spark, sf001).collect()]
    assert sorted(got) == sorted(kept) and 0 < len(kept) < len(readable)


def dated(folder):
    """{trx_id: time of the earliest line}"""
    table = pq.read_table(os.path.join(folder, "basket_lines.parquet"), columns=["trx_id", "scanned_at"]).to_pydict()
    first = {}
    for trx, time in zip(table["trx_id"], table["scanned_at"]):
        time = time.replace(tzinfo=None)
        first[trx] = min(time, first.get(trx, time))
    return first


def test_rules_by_month(spark, sf001, till):
    rules, first = ref.rules(ref.frequent_itemsets(till, 0.01), len(till), 0.01), dated(sf001)
    months = {}
    for trx, items in till.items():
        months.setdefault(first[trx].date().replace(day=1), []).append(items)
    rows = plans.rule_trend_by_month(spark, sf001).collect()
    assert len(rows) == len(rules) * len(months)
    got = {(tuple(r["antecedent"]), r["consequent"][0], r["month"]): r for r in rows}
    for month, baskets in months.items():
        for x, y in rules:
            x_in, y_in, both = (sum(set(s) <= b for b in baskets) for s in (x, [y], [*x, y]))
            r = got[x, y, month]
            assert r["baskets"] == both
            assert r["confidence"] is None if not x_in else close(r["confidence"], both / x_in)
            assert r["lift"] is None if not x_in or not y_in else close(r["lift"], both / x_in * len(baskets) / y_in)


def test_report_on_products(spark, sf001, till, tmp_path):
    sets = ref.frequent_itemsets(till, 0.01)
    rules = ref.rules(sets, len(till), 0.01)
    rows = {r["item"]: r for r in plans.market_basket_report(spark, sf001, str(tmp_path)).collect()}
    held = Counter(i for b in till.values() for i in b)
    suggested = Counter(y for b in till.values() for y in {y for x, y in rules if set(x) <= b and y not in b})
    assert set(rows) == set(held) and sum(suggested.values())
    for item, r in rows.items():
        own = sorted((-round(v[2], 10), y) for (x, y), v in rules.items() if x == (item,))
        assert (r["baskets"], r["itemsets"], r["rules_from"], r["rules_to"], r["recommended"], r["companion"]) == (
            held[item], sum(item in s for s in sets), sum(item in x for x, _ in rules), sum(item == y for _, y in rules),
            suggested[item], own[0][1] if own else None)
        assert close(r["share"], held[item] / len(till)) and (close(r["companion_lift"], -own[0][0]) if own else r["companion_lift"] is None)
    assert {p.name for p in tmp_path.iterdir()} == {"itemsets", "rules", "report"}


def test_changes_between_rule_releases(spark, sf001, till, tmp_path):
    now = ref.rules(ref.frequent_itemsets(till, 0.01), len(till), 0.01)
    cut = dt.datetime(2026, 3, 1)
    table = pq.read_table(os.path.join(sf001, "basket_lines.parquet"), columns=["trx_id", "item", "ingested_at"]).to_pydict()
    early = {}
    for trx, item, time in zip(*table.values()):
        if time.replace(tzinfo=None) < cut:
            early.setdefault(trx, set()).update({ref.item_key(item)} - {None})
    before = ref.rules(ref.frequent_itemsets(early, 0.01), len(early), 0.01)
    rows = plans.rule_release_changes(spark, sf001, "2026-03-01T00:00:00Z", str(tmp_path)).collect()
    assert len(rows) == len(now.keys() | before.keys()) and {r["change"] for r in rows} == {"added", "dropped", "kept"}
    for r in rows:
        key = tuple(r["antecedent"]), r["consequent"][0]
        assert r["change"] == ("added" if key not in before else "dropped" if key not in now else "kept")
        for name, rules in (("old", before), ("new", now)):
            for i, measure in enumerate(("support", "confidence", "lift")):
                value = r[f"{name}_{measure}"]
                assert close(value, rules[key][i]) if key in rules else value is None


def test_recommendations_on_later_baskets(spark, sf001, till):
    first, cut = dated(sf001), dt.datetime(2026, 6, 1)
    earlier = {t: b for t, b in till.items() if first[t] < cut}
    rules = ref.rules(ref.frequent_itemsets(earlier, 0.01), len(earlier), 0.01)
    common = Counter(i for b in earlier.values() for i in b)
    popular = sorted(common, key=lambda i: (-common[i], i))
    cases, hits, popular_hits = 0, Counter(), Counter()
    for trx in till.keys() - earlier.keys():
        if len(till[trx]) < 2:
            continue
        for hidden in till[trx]:
            cases, rest, best = cases + 1, till[trx] - {hidden}, {}
            for (x, y), v in rules.items():
                if y not in rest and set(x) <= rest:
                    best[y] = min(best.get(y, (0, 0, y)), (-round(v[2], 10), -round(v[1], 10), y))
            hits.update(k for k in range(1, 11) if hidden in sorted(best, key=best.get)[:k])
            popular_hits.update(k for k in range(1, 11) if hidden in [i for i in popular if i not in rest][:k])
    rows = sorted(map(tuple, plans.recommendation_backtest(spark, sf001).collect()))
    assert rows == [(k, cases, hits[k], pytest.approx(hits[k] / cases), popular_hits[k]) for k in range(1, 11)] and hits[1]
    assert {tuple(r)[1:] for r in plans.recommendation_backtest(spark, sf001, "2030-01-01T00:00:00Z").collect()} == {(0, 0, None, 0)}


def test_report_matches_rules_once_for_baskets_they_cannot_tell_apart(spark):
    baskets = spark.createDataFrame([(1, ["a", "x"]), (2, ["a", "y"]), (3, ["a", "b"]), (4, []), (None, ["a"])], "trx_id bigint, items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"], 0.2, 0.25, 1.25, 1)],
                                  "antecedent array<string>, consequent array<string>, support double, confidence double, lift double, count bigint")
    merged = R.baskets_by_rule_items(baskets.withColumn("freq", F.lit(1)), rules)
    assert sorted((r["items"], r["freq"]) for r in merged.collect()) == [([], 1), (["a"], 3), (["a", "b"], 1)]
    itemsets = spark.createDataFrame([(["a"], 4), (["b"], 1), (["a", "b"], 1)], "items array<string>, freq bigint")
    report = R.product_report(baskets, itemsets, rules, 5, "trx_id")
    assert {r["item"]: r["recommended"] for r in report.collect()} == {"a": 0, "b": 2, "x": 0, "y": 0}


def test_equal_later_baskets_are_ranked_once_and_count_each_time(spark):
    earlier = spark.createDataFrame([(["a", "b"],), (["b", "c"],)], "items array<string>")
    later = spark.createDataFrame([(["a", "b"],)] * 3 + [(["a", "b", "z"],), (["a"],)], "items array<string>")
    rules = spark.createDataFrame([(["a"], ["b"], 1.0, 1.0)], "antecedent array<string>, consequent array<string>, lift double, confidence double")
    first, second = sorted(map(tuple, backtest(earlier, later, rules, most=2).collect()))
    # The rule finds b alone; by what is common, a and b both come first once the other is in the basket.
    assert first == (1, 9, 4, pytest.approx(4 / 9), 8) and second == (2, 9, 4, pytest.approx(4 / 9), 8)


def test_one_mining_run_feeds_all_uses(spark, sf001):
    rules = plans.readable_rules(spark, sf001)
    for use in (plans.rule_containment_matches, plans.shopper_recommendations, plans.top_rules_by_support):
        assert sorted(use(spark, sf001, rules=rules).collect()) == sorted(use(spark, sf001).collect())


def test_containment_of_odd_rules(spark):
    """An empty antecedent, one with an item that no basket holds, an empty basket and a repeated rule."""
    baskets = spark.createDataFrame([(1, ["a", "b"]), (2, []), (3, ["b", "c"])], "id int, items array<string>")
    rules = spark.createDataFrame([([], ["a"]), (["a", "b"], ["c"]), (["b", "x"], ["a"]), (["b"], ["c"]), (["b"], ["c"])],
                                  "antecedent array<string>, consequent array<string>")
    got = sorted((r["id"], "".join(r["antecedent"]), r["consequent"][0], r["held"]) for r in containment_matches(baskets, rules, "id").collect())
    assert got == [(1, "", "a", True), (1, "ab", "c", False), (1, "b", "c", False), (1, "b", "c", False), (2, "", "a", False),
                   (3, "", "a", False), (3, "b", "c", True), (3, "b", "c", True)]
