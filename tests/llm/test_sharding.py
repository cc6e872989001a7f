"""The bounded-load ring: balance, slots, stability and movement."""

from collections import Counter, defaultdict

from shelfwise.llm.sharding import ring_shards


def test_balance_slots_and_repeated_rows(spark):
    rows = [(i, "a") for i in range(3000)] + [(7, None)] * 2000 + [(None, None)] * 9
    df = spark.createDataFrame(rows, "doc_id long, slot string")
    got = ring_shards(df, 13).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert len(got) == len(rows) and Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert set(slots) == set(range(13)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = ring_shards(df.repartition(5), 13).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))


def test_one_more_shard_moves_few_rows(spark):
    df = spark.range(20000)
    for slack, most in ((0.0, 0.2), (0.2, 0.12)):
        before, after = ({r.id: r.shard for r in ring_shards(df, n, slack=slack).collect()} for n in (20, 21))
        assert max(Counter(before.values()).values()) <= 1000 * (1 + slack) + 1
        assert sum(before[k] != after[k] for k in before) < most * 20000


def test_empty_and_tiny_tables(spark):
    assert ring_shards(spark.range(0), 40).count() == 0
    assert sorted(r.slot for r in ring_shards(spark.range(3), 40).collect()) == [0, 0, 0]
