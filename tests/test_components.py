"""Connected components and the identity resolution built on them."""

import random

from pyspark.sql import functions as F

from shelfwise.operators import components
from shelfwise.operators.components import connected_components
from shelfwise.plans.identity import resolve_identities


def brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)]
    edges += [(3, 3), (None, 4), edges[0], (500, 501)] + [(700, k) for k in range(701, 760)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert len(got) == len({r.node for r in got})
    assert {r.node: r.component for r in got} == brute(edges)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_chain_rising_toward_the_middle_resolves_in_few_rounds(spark, monkeypatch):
    # Keys 1 and 2 sit at the ends and keys rise toward the middle.
    order = list(range(1, 2000, 2)) + list(range(2000, 0, -2))
    rounds = []
    small = components._small
    monkeypatch.setattr(components, "_small", lambda x: rounds.append(1) or small(x))
    # Made-up people: neighbours share an e-mail address or a name, in turn.
    rows = []
    for i, sk in enumerate(order):
        rows.append((sk, f"mail{(i + 1) // 2}@example.com", f"First{i // 2}", "Last", 1, 2, 1980))
    df = spark.createDataFrame(rows, "c_customer_sk long, c_email_address string, c_first_name string, "
                                     "c_last_name string, c_birth_day int, c_birth_month int, c_birth_year int")
    got = resolve_identities(df).agg(F.min("person_sk"), F.max("person_sk"), F.min("group_size"),
                                     F.count(F.lit(1))).first()
    assert tuple(got) == (1, 1, 2000, 2000)
    assert len(rounds) <= 15
