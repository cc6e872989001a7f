"""Integrity, validation, de-duplication, identity resolution and history maintenance."""

import decimal
from collections import Counter

from pyspark.sql import functions as F

from tests.compare import same_multiset

from shelfwise.operators import quality
from shelfwise.operators.dedupe import distinct_rows
from shelfwise.operators.history import apply_item_batches, merge_item_changes, refresh_store_sales
from shelfwise.plans.identity import resolve_identities
from shelfwise.schema import DELIVERED, DELIVERED_TABLES
from shelfwise.sources.delimited import load_delimited, to_delimited
from shelfwise.sources.tables import read_delivered
from tests.compare import duck


def test_referential_integrity_matches_brute_force(spark, odd):
    got = {r[0]: r for r in quality.referential_integrity_report(
        {n: read_delivered(spark, odd, n) for n in DELIVERED_TABLES}).collect()}
    con = duck(odd)
    assert len(got) == 24
    for child_t, child_c, parent_t, parent_k in quality.REFERENCES:
        rows, values, orphan_rows = con.execute(f"""
            SELECT COUNT({child_c}),
                   COUNT(DISTINCT {child_c}) FILTER (WHERE {child_c} NOT IN (SELECT {parent_k} FROM {parent_t} WHERE {parent_k} IS NOT NULL)),
                   COUNT(*) FILTER (WHERE {child_c} NOT IN (SELECT {parent_k} FROM {parent_t} WHERE {parent_k} IS NOT NULL))
            FROM {child_t}""").fetchall()[0]
        r = got[f"{child_t}.{child_c}"]
        assert (r.child_rows, r.orphan_values, r.orphan_rows) == (rows, values, orphan_rows), child_c


def test_orphans_split_returns(spark, odd):
    returns = distinct_rows(read_delivered(spark, odd, "store_returns"), "store_returns")
    kept, orphans = quality.split_orphan_returns(returns, read_delivered(spark, odd, "store_sales"))
    assert kept.count() + orphans.count() == returns.count()
    expect = duck(odd).execute("""SELECT COUNT(*) FROM (SELECT DISTINCT * FROM store_returns) r
        WHERE NOT EXISTS (SELECT 1 FROM store_sales s WHERE s.ss_ticket_number = r.sr_ticket_number
                          AND s.ss_item_sk = r.sr_item_sk)""").fetchall()[0][0]
    assert orphans.count() == expect


def test_validation_counts_and_quarantine(spark, sf001, tmp_path):
    ss = read_delivered(spark, sf001, "store_sales")
    # Made-up broken lines: one with a wrong extended price, one with quantity 0.
    bad = ss.limit(2).withColumn("ss_ticket_number", F.col("ss_ticket_number") + 10**9)
    bad = bad.withColumn("ss_ext_sales_price", F.when(F.col("ss_item_sk") % 2 == 0, F.lit(decimal.Decimal("0.01")))
                         .otherwise(F.col("ss_ext_sales_price")).cast("decimal(7,2)"))
    df = ss.unionByName(bad.withColumn("ss_quantity", F.lit(0)))
    rules = quality.store_sales_rules()
    path = str(tmp_path / "failing")
    report = {r[0]: (r[1], r[2]) for r in quality.quarantine_failures(df, rules, path).collect()}
    assert len(report) == 9
    assert report["quantity_range"][1] == 2
    broken = Counter()
    for name, (terms, failed) in rules.items():
        checked = df.where(" AND ".join(f"{t} IS NOT NULL" for t in terms))
        lines = checked.where(failed).collect()
        assert report[name] == (checked.count(), len(lines))
        broken.update((*r, name) for r in lines)
    assert Counter(map(tuple, spark.read.parquet(path).collect())) == broken and len(broken) > 2
    clean = quality.quarantine_failures(ss, rules, str(tmp_path / "none")).collect()
    assert all(r.rows_failed == 0 for r in clean)


def test_dedupe_is_idempotent(spark, odd):
    ss = read_delivered(spark, odd, "store_sales")
    once = distinct_rows(ss, "store_sales")
    assert once.count() == ss.distinct().count()
    assert distinct_rows(once, "store_sales").count() == once.count()


def _brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    seen = {}
    for sk, email, first, last, d, m, y in rows:
        keys = []
        if email is not None:
            keys.append(("e", email.strip().lower()))
        if None not in (first, last, d, m, y):
            keys.append(("n", first.strip().lower(), last.strip().lower(), d, m, y))
        for k in keys:
            if k in seen:
                union(sk, seen[k])
            else:
                seen[k] = sk
    groups = {}
    for sk in parent:
        groups.setdefault(find(sk), []).append(sk)
    return {sk: (min(g), len(g)) for g in groups.values() for sk in g}


def test_identity_resolution_matches_union_find(spark, odd):
    shopper = read_delivered(spark, odd, "shopper")
    got = {r[0]: (r[1], r[2]) for r in resolve_identities(shopper).collect()}
    rows = shopper.select("c_customer_sk", "c_email_address", "c_first_name", "c_last_name",
                          "c_birth_day", "c_birth_month", "c_birth_year").collect()
    assert got == _brute_force_groups(rows)


def test_identity_long_chain(spark):
    # Made-up customers forming one chain: row i shares an e-mail with i+1
    # when i is even, and a name and birth date when i is odd.
    rows = []
    for i in range(1, 41):
        email = f"p{(i + 1) // 2}@example.com" if True else None
        first = f"N{i // 2}"
        rows.append((i, email if i % 2 else f" P{i // 2}@Example.com ", first, "Lee", 1, 2, 1980))
    schema = "c_customer_sk bigint, c_email_address string, c_first_name string, c_last_name string, " \
             "c_birth_day int, c_birth_month int, c_birth_year int"
    df = spark.createDataFrame(rows, schema)
    got = {r[0]: (r[1], r[2]) for r in resolve_identities(df).collect()}
    assert got == _brute_force_groups(rows)


def test_item_history_merge_replays(spark, sf01):
    item = read_delivered(spark, sf01, "item")
    first = item.groupBy("i_item_id").agg(F.min("i_rec_start_date").alias("f"))
    tagged = item.join(first, "i_item_id").select(*item.columns, "f")
    initial = tagged.where("i_rec_start_date = f").drop("f").withColumn("i_rec_end_date", F.lit(None).cast("date"))
    initial = initial.select(*item.columns)
    later = tagged.where("i_rec_start_date <> f").drop("f").select(*item.columns)
    dates = sorted(r[0] for r in later.select("i_rec_start_date").distinct().collect())
    batches = [later.where(F.col("i_rec_start_date") == d) for d in dates]
    import tempfile
    out = apply_item_batches(spark, initial, batches, tempfile.mkdtemp(dir="/tmp"))
    assert same_multiset(out, item)
    again = merge_item_changes(out, batches[0])
    assert same_multiset(again, out)


def test_sales_refresh_laws(spark, odd, tmp_path):
    sales = distinct_rows(read_delivered(spark, odd, "store_sales"), "store_sales").checkpoint()
    returns = distinct_rows(read_delivered(spark, odd, "store_returns"), "store_returns")
    early = F.col("ss_sold_date_sk").isNull() | (F.col("ss_sold_date_sk") < 2452276)
    twice = sales.where(~early).unionByName(sales.where(~early)).checkpoint()
    s, r = refresh_store_sales(spark, sales.where(early), returns, twice, 2452276, 2452306,
                               str(tmp_path))
    expect = sales.where(~F.col("ss_sold_date_sk").between(2452276, 2452306) | F.col("ss_sold_date_sk").isNull())
    assert same_multiset(s, expect)
    gone = sales.where(F.col("ss_sold_date_sk").between(2452276, 2452306))
    lost = returns.join(gone.select(F.col("ss_ticket_number").alias("sr_ticket_number"),
                                    F.col("ss_item_sk").alias("sr_item_sk")),
                        ["sr_ticket_number", "sr_item_sk"], "left_semi")
    assert r.count() == returns.count() - lost.count()


def test_delimited_load_rejects_only_corrupted(spark, sf001, tmp_path):
    ss = read_delivered(spark, sf001, "store_sales")
    bad = to_delimited(ss.where(F.col("ss_ticket_number") % 100 == 0).withColumn("ss_quantity", F.lit("x")))
    bad_n = bad.count()
    src = str(tmp_path / "src")
    to_delimited(ss).unionByName(bad).repartition(3).write.text(src)
    out = load_delimited(spark, src, DELIVERED["store_sales"], str(tmp_path / "t"), str(tmp_path / "rej"))
    assert same_multiset(out, ss)
    rej = spark.read.text(str(tmp_path / "rej"))
    assert rej.count() == bad_n and same_multiset(rej, bad)
