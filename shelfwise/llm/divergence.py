"""How far the sources of a language differ in the words they use.

Every group (the documents of one language and source) is a smoothed
distribution over the terms its language keeps.  Two groups p and q diverge at a
term by ``(p - q)^2 / (p + q)``; the audit adds this up over all kept terms for
each pair of groups, and lists the terms that set a group apart from its
language.  All values are whole billionths, so results are exact and don't
depend on the order of summation.

*Row accumulation.*  Nearly all counts are zero, and a missing term has the same
probability throughout a group, its baseline.  A pair's sum is therefore what
two empty groups would give, plus a correction for each term that either group
has.  Terms are dealt to tasks, each of which holds an index from its terms to
the groups that use them.  A group scatters its terms through that index into a
dense accumulator with one place per peer, as in Gustavson's sparse matrix
product, so a task emits one number per pair of groups that meet there, never
one per shared term.  Terms that only one of the two has are settled without
meeting: groups hold few distinct counts, and all terms with the same count
have the same correction.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm import text as tx
from shelfwise.session import stored

UNIT = 1_000_000_000
INDEX_ROWS = 500_000

_TERM = np.zeros(256, bool)
_TERM[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term in each group.

    Terms are runs of letters and of all characters beyond ASCII, with A-Z in
    lower case.  Nulls count as empty text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in tx.slices(batch, "body"):
                raw, offsets = tx.byte_view(part.column(2))
                solid = _TERM[raw]
                cut = np.zeros(len(raw) + 1, bool)
                cut[offsets] = True
                start = np.flatnonzero(solid & (~np.append(False, solid[:-1])[:len(raw)] | cut[:-1]))
                end = np.flatnonzero(solid & (~np.append(solid[1:], False)[:len(raw)] | cut[1:])) + 1
                row = np.searchsorted(offsets, start, "right") - 1
                names = list(zip(part.column(0).to_pylist(), part.column(1).to_pylist()))
                groups = {name: i for i, name in enumerate(dict.fromkeys(names))}
                lower = np.where((raw >= 65) & (raw < 91), raw + 32, raw).astype(np.uint8)
                # Occurrences become one entry a document and term, then one a group and term.
                _, first, term = np.unique(tx.SpanHash(lower)(start, end), return_index=True, return_inverse=True)
                _, once, n = np.unique(row * len(first) + term, return_index=True, return_counts=True)
                group = np.array([groups[name] for name in names], np.int64)[row[once]]
                key, at, same = np.unique(group * len(first) + term[once], return_index=True, return_inverse=True)
                spans = first[term[once[at]]]
                of = pa.array(group[at])
                lists = [pa.array(column, pa.string()).take(of) for column in zip(*groups)]
                yield pa.RecordBatch.from_arrays(
                    [*lists, pa.array([lower[a:b].tobytes().decode() for a, b in zip(start[spans], end[spans])], pa.string()),
                     pa.array(np.bincount(same, n, len(key)).astype(np.int64)),
                     pa.array(np.bincount(same, minlength=len(key)).astype(np.int64))],
                    ["lang", "source", "term", "n", "docs"])

    sent = docs.select(_named(lang), _named(source), tx.text_bytes(f"`{text}`").alias("body"))
    return (sent.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _named(column: str) -> Column:
    return F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))


def share(count, total):
    """``1 + UNIT * count // total`` for counts below 9e14, in steps that fit 64 bits."""
    whole, rest = count // total, count % total
    for step in (10_000, 10_000, 10):
        whole, rest = whole * step + rest * step // total, rest * step % total
    return 1 + whole


def divergence(p, q):
    return (p - q) * (p - q) // (p + q)


def _prepared(docs: DataFrame, text: str, lang: str, source: str, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Kept terms of the groups (``lang, source, term, n, in_lang``) and all groups (``lang, source, total, terms``).

    ``total`` is a group's occurrences of kept terms, ``lang_total`` that of its
    language, ``terms`` the number of terms the language keeps.
    """
    counts = stored(term_counts(docs, text, lang, source), "terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    terms = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept-terms")
    langs = (terms.groupBy("lang").agg(F.sum("n").alias("lang_total"))
             .join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang"))
    groups = (docs.select(_named(lang).alias("lang"), _named(source).alias("source")).distinct()
              .join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").fillna(0, ["total", "lang_total", "terms"]))
    return terms, stored(groups, "groups")


def _shared(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: corrections for the terms that both groups of a pair have."""
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            if sum(t.num_rows for t in held) >= INDEX_ROWS:
                # The last term may go on in the next batch, so it waits.
                table = pa.concat_tables(held).combine_chunks()
                last = table.num_rows - _run_at_end(table)
                yield from _accumulated(table.slice(0, last))
                held = [table.slice(last)]
        if held:
            yield from _accumulated(pa.concat_tables(held).combine_chunks())

    index = (terms.join(groups.where("terms > 0").drop("lang_total"), ["lang", "source"])
             .select("lang", "term", "source", "n", "total", "terms"))
    return (index.repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(accumulate, "lang string, source string, item string, value long"))


def _run_at_end(table: pa.Table) -> int:
    """Rows of the last term, which are at the end of a sorted table."""
    n, size = table.num_rows, 1
    lang, term = table["lang"], table["term"]
    while size < n and lang[n - size - 1] == lang[n - 1] and term[n - size - 1] == term[n - 1]:
        size += 1
    return size if size < n else 0


def _accumulated(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """The corrections between all groups of sorted rows ``lang, term, source, n, total, terms``."""
    if not table.num_rows:
        return
    codes = lambda name: table[name].combine_chunks().dictionary_encode()
    langs, sources, words = codes("lang"), codes("source"), codes("term")
    lang, source, word = (x.indices.to_numpy().astype(np.int64) for x in (langs, sources, words))
    n, total, kept = (table[c].to_numpy() for c in ("n", "total", "terms"))
    size = total + 2 * kept
    p, zero = share(n + 2, size), share(np.full(len(n), 2), size)
    peers, peer = np.unique(lang * len(sources.dictionary) + source, return_inverse=True)
    base = np.zeros(len(peers), np.int64)
    base[peer] = zero
    # The index: where the rows of each term begin and end.
    begins = np.flatnonzero(np.append(True, (lang[1:] != lang[:-1]) | (word[1:] != word[:-1])))
    ends = np.append(begins[1:], len(n))
    at = np.repeat(np.arange(len(begins)), ends - begins)
    rows = np.argsort(peer, kind="stable")
    edges = np.searchsorted(peer[rows], np.arange(len(peers) + 1))
    for one in range(len(peers)):
        mine = rows[edges[one]:edges[one + 1]]
        posts = ends[at[mine]] - begins[at[mine]]
        others = np.repeat(begins[at[mine]] - np.cumsum(posts) + posts, posts) + np.arange(posts.sum())
        own = np.repeat(p[mine], posts)
        theirs, empty = p[others], zero[others]
        value = (divergence(own, theirs) - divergence(own, empty) - divergence(base[one], theirs)
                 + divergence(base[one], empty))
        sums = np.zeros(len(peers), np.int64)
        np.add.at(sums, peer[others], value)
        sums[one] = 0
        met = np.flatnonzero(sums)
        if len(met):
            named = lambda column, which: column.dictionary.take(pa.array(which)).cast(pa.string())
            pair = np.full(len(met), peers[one])
            yield pa.RecordBatch.from_arrays(
                [named(langs, pair // len(sources.dictionary)), named(sources, pair % len(sources.dictionary)),
                 named(sources, peers[met] % len(sources.dictionary)), pa.array(sums[met])],
                ["lang", "source", "item", "value"])


def _single(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: what two groups give without terms in common, in both orders."""
    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, source, total, kept, counts, peers in zip(*batch.columns):
                total, kept = total.as_py(), kept.as_py()
                names, totals = peers.values.flatten()
                size = totals.to_numpy() + 2 * kept
                empty = share(np.full(len(size), 2), np.maximum(size, 1))
                own = share(2, max(total + 2 * kept, 1))
                blank = divergence(own, empty)
                sums = np.zeros(len(size), np.int64)
                for n, times in zip(*(x.to_pylist() for x in counts.values.flatten())) if counts.is_valid else ():
                    sums += times * (divergence(share(n + 2, total + 2 * kept), empty) - blank)
                other = pa.array(np.flatnonzero(np.array(names.to_pylist(), object) != source.as_py()))
                here, there = pa.array([source.as_py()] * len(other), pa.string()), names.take(other)
                one, two = pa.array(sums + kept * blank).take(other), pa.array(sums).take(other)
                langs = pa.array([lang.as_py()] * len(other), pa.string())
                for row in ([langs, here, there, one], [langs, there, here, two]):
                    yield pa.RecordBatch.from_arrays(row, ["lang", "source", "item", "value"])

    sizes = (terms.groupBy("lang", "source", "n").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("lang", "source").agg(F.collect_list(F.struct("n", "times")).alias("counts")))
    peers = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "total")).alias("peers"))
    rows = groups.join(sizes, ["lang", "source"], "left").join(peers, "lang")
    return rows.select("lang", "source", "total", "terms", "counts", "peers").mapInArrow(
        accumulate, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occurs.

    Part ``pair`` has each other source of the language with the divergence
    summed over the terms in at least ``min_docs`` of the language's documents.
    Part ``term`` has the ``top`` terms that the group uses more than its
    language, by their divergence from it.  Ranks start at 1 with the largest
    value; ties go by the item.  Null names count as empty, and so do null
    texts; a language without kept terms has pairs of value 0 and no terms.
    """
    terms, groups = _prepared(docs, text, lang, source, min_docs)
    pairs = (_shared(terms, groups).union(_single(terms, groups)).groupBy("lang", "source", "item")
             .agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    def share_of(count: str, total: str) -> Column:
        return F.expr(f"1 + (cast({count} + 2 as decimal(28,0)) * {UNIT}) div ({total} + 2 * terms)").cast("long")

    p, q = F.col("p"), F.col("q")
    marked = (terms.join(groups, ["lang", "source"])
              .withColumn("p", share_of("n", "total")).withColumn("q", share_of("in_lang", "lang_total")).where(p > q)
              .select("lang", "source", F.col("term").alias("item"),
                      F.expr("(p - q) * (p - q) div (p + q)").cast("long").alias("value"), F.lit("term").alias("part")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = [part.withColumn("rank", F.row_number().over(order)) for part in (pairs, marked)]
    return (ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_divergence(spark, root: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source"))
