"""Recommendations by rules, against every rule tried on every basket."""

from __future__ import annotations

from collections import Counter, defaultdict

from quarry.plans import baskets, baskets_sql
from tests.helpers import assert_matches_sql, duck


def test_recommendations_match_all_rules(spark, sf001):
    assert_matches_sql(baskets.basket_recommendations(spark, sf001), duck(sf001), baskets_sql.BASKET_RECOMMENDATIONS_SQL)


def test_backtest_hides_every_item_once(spark, sf0001):
    rows = baskets.checkout_baskets(spark, sf0001).selectExpr("purchased_at < '2025-10-01' AS past", "items").collect()
    past = [r["items"] for r in rows if r.past]
    later = [r["items"] for r in rows if not r.past and len(r["items"]) > 1]
    held: Counter = Counter(x for items in past for x in items)
    best = sorted(held, key=lambda x: (-held[x], x.encode()))
    rules = baskets.rules_of(spark.createDataFrame([(k, x) for k, x in enumerate(past)], "basket_id long, items array<string>")).collect()
    want: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for items in later:
        for hidden in items:
            left = set(items) - {hidden}
            scores: dict[str, float] = {}
            for r in rules:
                if set(r.antecedent) <= left and r.consequent not in left:
                    scores[r.consequent] = max(scores.get(r.consequent, 0), r.confidence)
            top = sorted(scores, key=lambda x: (-scores[x], x.encode()))[:3]
            case = want[hidden]
            case[0] += 1
            case[1] += hidden in top
            case[2] += hidden in [x for x in best if x not in left][:3]
    got = {r["item"]: [r.cases, r.hits, r.bestseller_hits] for r in baskets.basket_recommendation_backtest(spark, sf0001).collect()}
    assert got == want
