"""Quality rules that reject texts repeating themselves.

A suffix array over the words of a text lists its suffixes in order, so
suffixes that begin alike are neighbours, and the longest common prefix of two
neighbours is a repeated run of words that can't be made longer.  The rules
unite the spans of all such runs of at least ``min_words`` words and reject a
text when too much of it is covered or when one run is too long.

The arrays of all texts of a slice are built together by prefix doubling: ranks
of single words, then of 2, 4, 8 ... words, sorting again only suffixes that
still tie.  Words of different texts never compare equal.  The work for a text
depends on that text alone: no shuffle, and memory follows the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm import text as tx

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "covered_words long, longest_repeat long")


def longest_repeats(ids: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run starting there that occurs elsewhere too."""
    n = len(ids)
    out = np.zeros(n, np.int64)
    if n < 2:
        return out
    order = np.argsort(ids, kind="stable")
    levels: list[np.ndarray] = []
    rank = np.empty(n, np.int64)
    new = np.ones(n, bool)
    new[1:] = ids[order[1:]] != ids[order[:-1]]
    head = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = head
    active = order[~(new & np.append(new[1:], True))]
    levels.append(rank)
    width = 1
    while len(active):
        rank = levels[-1].copy()
        ahead = active + width
        follow = np.where(ahead < n, levels[-1][np.minimum(ahead, n - 1)] + 1, 0)
        old = levels[-1][active]
        key = (old << 32) | follow
        by = np.argsort(key, kind="stable")
        active, key, old = active[by], key[by], old[by]
        at = np.arange(len(active))
        new = np.ones(len(active), bool)
        new[1:] = key[1:] != key[:-1]
        group = np.ones(len(active), bool)
        group[1:] = old[1:] != old[:-1]
        inside = np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        rank[active] = old + inside
        levels.append(rank)
        active = active[~(new & np.append(new[1:], True))]
        width *= 2
    array = np.empty(n, np.int64)
    array[levels[-1]] = np.arange(n)
    left, right = array[:-1], array[1:]
    same = levels[0][left] == levels[0][right]
    left, right = left[same], right[same]
    common = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + common, right + common
        inside = (a < n) & (b < n)
        equal = inside & (levels[k][np.minimum(a, n - 1)] == levels[k][np.minimum(b, n - 1)])
        common[equal] += 1 << k
    np.maximum.at(out, left, common)
    np.maximum.at(out, right, common)
    return out


def _covered(length: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie inside a run of at least ``least`` positions."""
    n = len(length)
    at = np.flatnonzero(length >= least)
    steps = np.bincount(at, minlength=n + 1) - np.bincount(at + length[at], minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _repeated_lines(w: tx.Words, rows: int) -> np.ndarray:
    """Per row, the lines that hold a word and equal an earlier line."""
    feeds = np.flatnonzero(w.raw == 10)
    start = np.union1d(w.offsets[:-1], feeds + 1)
    start = start[start < len(w.raw)]
    if not len(start):
        return np.zeros(rows, np.int64)
    end = np.append(start[1:], len(w.raw))
    end = np.where(w.raw[end - 1] == 10, end - 1, end)
    filled = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[filled], end[filled]
    row = np.searchsorted(w.offsets, start, "right") - 1
    code = w.spans(start, end) ^ tx.mix(row.astype(np.uint64) + np.uint64(1))
    _, first = np.unique(code, return_index=True)
    again = np.ones(len(code), bool)
    again[first] = False
    return np.bincount(row[again], minlength=rows).astype(np.int64)


def measure(column: pa.Array, min_words: int) -> dict[str, np.ndarray]:
    """The measures of every text of a binary column."""
    w, rows = tx.words(column), len(column)
    ids = w.hash ^ tx.mix(w.row.astype(np.uint64) + np.uint64(1))
    repeat = longest_repeats(ids)
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, w.row, repeat)
    lead = np.concatenate([[0], np.cumsum((w.raw & 0xC0) != 0x80)])
    symbol = np.concatenate([[0], np.cumsum(np.isin(w.raw, np.frombuffer(SYMBOLS, np.uint8)))])
    return {
        "n_words": tx.per_row(w.row, rows),
        "word_chars": tx.per_row(w.row, rows, lead[w.end] - lead[w.start]),
        "n_symbols": symbol[w.offsets[1:]] - symbol[w.offsets[:-1]],
        "n_dup_lines": _repeated_lines(w, rows),
        "n_repeat_words": tx.per_row(w.row, rows, _covered(repeat, 3)),
        "covered_words": tx.per_row(w.row, rows, _covered(repeat, min_words)),
        "longest_repeat": longest,
    }


def repetition_rules(docs: DataFrame, text: str = "text", min_words: int = 8,
                     max_covered: float = 0.3, max_longest: int = 100) -> DataFrame:
    """``docs`` without the text column, with its measures and the verdict ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with over half of
    their words in repeated three-word windows.  Other texts fail when runs of
    at least ``min_words`` repeated words cover more than ``max_covered`` of
    their words, or when a repeated run has more than ``max_longest`` words.
    Long runs lie within repeated three-word windows, so ``max_covered`` only
    matters below one half; of texts labelled good, one in a thousand has more
    than 0.3, mostly short ones with the same line at the top and the bottom.
    A null or empty text has no words and fails.  Repeated rows are judged
    one by one, and every other column passes through.
    """
    measured = tx.map_text(docs, text, MEASURES, lambda column: list(measure(column, min_words).values()))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    kept = (~failed & (F.col("covered_words") <= max_covered * F.col("n_words"))
            & (F.col("longest_repeat") <= max_longest))
    return measured.withColumns({"base_failed": failed, "kept": kept})


def repetition_verdicts(spark, root: str) -> DataFrame:
    """The repetition measures and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return repetition_rules(docs)
