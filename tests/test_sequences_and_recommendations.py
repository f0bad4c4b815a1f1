"""Page sequences against brute force, and recommendations for users of separate groups."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

from shoptrail.plans.recommendations import recommend_products
from shoptrail.plans.sequences import frequent_page_sequences
from shoptrail.sources.tables import clickstream_from_rows
from tests.edge_fixture import EVENT_TYPES_ROWS, edge_clickstream, event_rows

START = datetime(2026, 1, 1)


def test_sequences_match_brute_force(spark):
    # Made-up visits of up to seven views over five pages, so that pages repeat.
    draw = random.Random(3)
    visits = [[draw.randint(1, 5) for _ in range(draw.randint(1, 7))] for _ in range(100)]
    rows = event_rows([(f"v{i}", "c1", START, [(1, p) for p in pages]) for i, pages in enumerate(visits)])
    followed = Counter()
    for pages in visits:
        followed.update({c for n in range(2, len(pages) + 1) for c in combinations(pages, n)})
    for share in (0.07, 0.29):
        found = frequent_page_sequences(edge_clickstream(spark, rows), share).collect()
        expected = {", ".join(map(str, s)): (len(s), n) for s, n in followed.items() if n >= round(share * 100)}
        assert {r.pages: (r.num_pages, r.num_visits) for r in found} == expected
        assert len(found) == len(expected)
        assert all(r.visit_share == r.num_visits / 100 for r in found)


def test_recommendations_stay_within_a_users_group(spark):
    # Made-up groups: users of each only touch products of their own.
    draw = random.Random(5)
    users, events, bought = [], [], set()
    for user in range(500):
        cookie, group = f"c{user}", user % 5
        users.append((10**12 + user, cookie, START))
        chosen = draw.sample(range(group * 60, group * 60 + 60), draw.randint(6, 12))
        for i, product in enumerate(chosen):
            kinds = [1, 2, 3] if i == 0 else [1]
            bought |= {(10**12 + user, product)} if i == 0 else set()
            events += [
                (f"{cookie}-{i}", cookie, 1000 + product, kind, n + 1, START + timedelta(minutes=n), START)
                for n, kind in enumerate(kinds)
            ]
    pages = [(1000 + p, f"Product {p}", "A", p) for p in range(300)]
    cs = clickstream_from_rows(spark, users, events, pages, EVENT_TYPES_ROWS)
    found = recommend_products(cs).collect()
    lists = {}
    for r in sorted(found):
        lists.setdefault(r.user_id, []).append(r)
    assert len(lists) == 500
    for rows in lists.values():
        assert [r.rank for r in rows] == list(range(1, 11))
        assert [r.score for r in rows] == sorted((r.score for r in rows), reverse=True)
        assert len({r.product_id for r in rows}) == 10
    assert not bought & {(r.user_id, r.product_id) for r in found}
    own = sum(r.product_id // 60 == (r.user_id - 10**12) % 5 for r in found)
    assert own >= 0.9 * len(found)


def test_no_events(spark):
    nothing = clickstream_from_rows(spark)
    assert frequent_page_sequences(nothing).count() == 0
    assert recommend_products(nothing).count() == 0


def test_short_lists_when_few_products_are_left(spark):
    found = recommend_products(edge_clickstream(spark)).collect()
    assert {r.user_id for r in found} <= {1, 2}
    assert len({(r.user_id, r.product_id) for r in found}) == len(found)
