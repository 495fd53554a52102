"""Components of links against brute force."""

import random

from payguard.operators.graph import connected_components


def test_components_match_brute_force(spark):
    rng = random.Random(3)
    # A long chain, a node with very many links, scattered pairs, a link to itself and repeated links.
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(1000, 1400)] + [(7, 7)]
    links += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    links += links[:10]
    lowest = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in lowest:
        moved = False
        for a, b in links:
            if a != b and lowest[a] != lowest[b]:
                lowest[a] = lowest[b] = min(lowest[a], lowest[b])
                moved = True
        if not moved:
            break
    names = lambda n: f"C{n:05}"
    for kind, name in (("long", int), ("string", names)):
        got = connected_components(spark.createDataFrame([(name(a), name(b)) for a, b in links], f"a {kind}, b {kind}")).collect()
        assert sorted(map(tuple, got)) == sorted((name(n), name(low)) for n, low in lowest.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
