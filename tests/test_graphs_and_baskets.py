"""Compare connected components, PageRank and frequent itemsets with brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import prod

import pytest

from tests.comparing import assert_same_rows
from tests.rows import DAY, click, make_input_df, line, view
from tillhouse.analytics.baskets import find_frequent_itemsets
from tillhouse.analytics.graphs import rank_skus_by_browsing, group_linked_devices


def test_device_groups_match_connected_components_including_long_chains(spark):
    rng = random.Random(4)
    chain = [
        (f"chain{i + step:03d}", f"link{i}") for i in range(150) for step in (0, 1)
    ]
    star = [("hub", f"user{i}") for i in range(100)]
    sparse = [
        (f"device{rng.randrange(150)}", f"user{rng.randrange(300)}") for _ in range(120)
    ]
    edges = (
        chain
        + star * 2
        + sparse
        + [("alone", None), ("blank", ""), ("", ""), ("user1", "hub"), ("hub", None)]
    )

    components = {mid: {mid} for mid, _ in edges}
    devices_by_user = defaultdict(set)
    for mid, uid in edges:
        if uid:
            devices_by_user[uid].add(mid)
    for devices in devices_by_user.values():
        merged = set().union(*[components[mid] for mid in devices])
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (
            mid,
            min(component),
            len(component),
            sum(devices <= component for devices in devices_by_user.values()),
        )
        for mid, component in components.items()
    ]

    views = [
        view(seq, None, mid=mid, common={"uid": uid})
        for seq, (mid, uid) in enumerate(edges)
    ]
    assert_same_rows(
        group_linked_devices(make_input_df(spark, "page_log", views)), expected
    )


def test_browse_rank_matches_twenty_pagerank_iterations(spark):
    rng = random.Random(5)
    click_paths = {
        (mid, day): rng.choices(range(25), k=rng.randint(1, 5))
        for mid in "abcdefg"
        for day in (0, 1)
    }
    clicks = [
        (mid, day, sku) for (mid, day), path in click_paths.items() for sku in path
    ]
    views = [
        click(seq, day * DAY, sku, mid=mid)
        for seq, (mid, day, sku) in enumerate(clicks)
    ]
    views += [click(900, None, 99), click(901, 0, "1,6", mid="a")]

    edges = [
        (src, dst)
        for path in click_paths.values()
        for src, dst in pairwise(path)
        if src != dst
    ]
    out_degree = Counter(src for src, _ in edges)
    skus = {sku for _, _, sku in clicks}
    scores = dict.fromkeys(skus, 1 / len(skus))
    for _ in range(20):
        contributions = dict.fromkeys(
            skus, sum(scores[sku] for sku in skus if not out_degree[sku]) / len(skus)
        )
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {sku: 0.15 / len(skus) + 0.85 * contributions[sku] for sku in skus}

    assert dict(
        rank_skus_by_browsing(make_input_df(spark, "page_log", views)).collect()
    ) == pytest.approx(scores, rel=1e-12)


def test_frequent_itemsets_count_large_baskets_without_truncation(spark):
    rng = random.Random(6)
    baskets = [
        set(rng.sample(range(30), size))
        for size in [25, 24, 20, *rng.choices(range(1, 6), k=60)]
    ]
    items = [
        (order_id, sku) for order_id, basket in enumerate(baskets) for sku in basket
    ] + [(None, 1), (0, None)]
    lines = [
        line(i, order_id, 0, sku_id=sku) for i, (order_id, sku) in enumerate(items * 2)
    ]

    counts = Counter(
        itemset
        for basket in baskets
        for size in (1, 2, 3)
        for itemset in combinations(sorted(basket), size)
    )
    expected = [
        (
            *(*itemset, None)[:3],
            count,
            count
            / len(baskets)
            / prod(counts[(sku,)] / len(baskets) for sku in itemset),
        )
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= 3
    ]
    assert_same_rows(
        find_frequent_itemsets(
            make_input_df(spark, "order_detail", lines), giant_size=10
        ),
        expected,
    )
