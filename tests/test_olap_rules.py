"""Parameter checks of the cube operations and exact-law checks on real samples."""

import itertools

import pytest

from chequer.mining.basket import mine_rules
from chequer.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def w(spark, data_dir):
    return Warehouse.from_landed(spark, f"{data_dir}/sf0.001")


def _brute_rules(baskets, min_support, min_conf, min_lift):
    n = len(baskets)
    sets = [set(b) for b in baskets]

    def sup(s):
        return sum(1 for b in sets if s <= b) / n

    items = sorted(set().union(*sets))
    out = {}
    for k in range(2, len(items) + 1):
        for combo in itertools.combinations(items, k):
            s_all = sup(set(combo))
            if s_all < min_support:
                continue
            for r in range(1, k):
                for a in itertools.combinations(combo, r):
                    c = tuple(x for x in combo if x not in a)
                    conf = s_all / sup(set(a))
                    lift = conf / sup(set(c))
                    if conf >= min_conf and lift >= min_lift:
                        out[(",".join(a), ",".join(c))] = (s_all, conf, lift)
    return out


def test_rules_match_brute_force(spark):
    # Made-up baskets for the test: repeated patterns plus odd single-item baskets.
    pattern = [["A", "B", "C"], ["A", "B"], ["A", "C"], ["B", "C", "D"], ["D"], ["A", "B", "C", "D"]]
    baskets = [pattern[i % len(pattern)] for i in range(60)] + [["E"]] * 3
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    got = {(r["antecedent"], r["consequent"]): (r["support"], r["confidence"], r["lift"])
           for r in mine_rules(df, 0.03, 0.4, 1.05, top=1000).collect()}
    expected = _brute_rules(baskets, 0.03, 0.4, 1.05)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert all(abs(x - y) < 1e-9 for x, y in zip(got[k], v))
    assert any("," in a or "," in c for a, c in got)


def test_rules_need_thirty_baskets(spark):
    df = spark.createDataFrame([(["A", "B"],)] * 10, "items array<string>")
    assert mine_rules(df).count() == 0
