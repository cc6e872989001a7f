"""N-best segmentation into SentencePiece pieces, and decoding.

A text's pieces form a lattice: every vocabulary piece that matches somewhere is
an edge, and a segmentation is a path.  A forward Viterbi pass gives the best
score from the start to each position.  Searching backward from the end, those
scores are the exact cost of what is still open, so A* pops complete paths best
first and touches little besides them.

No piece goes on past a word into a space or punctuation, so the lattice
falls apart there and a text's best segmentations combine those of its words.
Words repeat, so a batch of texts has each of them scored once, all together,
and tasks keep a bounded number of results.  Alternatives are searched only for
words whose second choice costs least.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from shelfwise.llm import text as tx
from shelfwise.llm.tokens import tokenizer_file

SPACE = "▁"
KEPT_WORDS = 400_000
LONG_WORD = 40
JOINED_PIECES = 1_000_000  # decoded at once


class Lattice:
    """Scored pieces of a SentencePiece model.

    The scores of a unigram model are log-probabilities.  A BPE model has merge
    ranks instead; by Zipf's law a piece of rank r is taken to have a
    probability in proportion to 1 / (r + 2).
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.names = [sp.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.unknown = sp.unk_id()
        plain = [i for i in range(size) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        ranks = all(float(sp.get_score(i)).is_integer() for i in plain)
        norm = math.log(sum(1 / (2 - sp.get_score(i)) for i in plain)) if ranks else 0.0
        self.pieces = {self.names[i]: (-math.log(2 - sp.get_score(i)) - norm if ranks else sp.get_score(i), i)
                       for i in plain}
        self.least = min(s for s, _ in self.pieces.values()) - 10.0
        # Every beginning of a piece leads to that piece or, if it is none itself, to nothing yet.
        self.begun = {name[:k]: () for name in self.pieces for k in range(1, len(name))} | self.pieces
        self.longest = max(map(len, self.pieces))
        # The same beginnings as a trie: sorted keys of (node, next character), the nodes they lead to, and
        # the piece that each node spells.
        node = {name: i for i, name in enumerate(self.begun, 1)} | {"": 0}
        keys = np.array([node[name[:-1]] << 21 | ord(name[-1]) for name in self.begun])
        self._leads = np.argsort(keys) + 1
        self._keys = keys[self._leads - 1]
        ends = [piece or (-math.inf, -1) for piece in self.begun.values()]
        self._score = np.array([0.0, *(score for score, _ in ends)])
        self._id = np.array([-1, *(i for _, i in ends)], np.int32)
        # A word ends before punctuation.  Letters and digits that some piece continues with punctuation count as such.
        bound = re.escape("_" + "".join({a for name in self.pieces for a, b in zip(name, name[1:])
                                         if a.isalnum() and not b.isalnum()}))
        letter, mark = f"[^\\W{bound}]", f"(?:[^\\w{SPACE}\n]|[{bound}])"
        self._cut = re.compile(f"{SPACE}*{mark}*{letter}+|{SPACE}*{mark}+|\n|{SPACE}+")

    def words(self, text: str) -> list[str]:
        """Stretches that no piece crosses; their concatenation is the text with a space before it."""
        return self._cut.findall((SPACE + text).replace(" ", SPACE)) if text else []

    def edges(self, word: str, end: int) -> list[tuple[int, float, tuple[int, ...]]]:
        """(start, score, ids) of the pieces that end at ``end``; unknown characters fall back to bytes."""
        found = [(s, p[0], p[1:]) for s in range(max(0, end - self.longest), end)
                 if (p := self.pieces.get(word[s:end]))]
        if word[end - 1] not in self.pieces:
            data = word[end - 1].encode()
            ids = tuple(self.bytes.get(b, self.unknown) for b in data)
            found.append((end - 1, self.least * len(data), ids))
        return found

    def forward(self, word: str) -> tuple[list[float], tuple[int, ...], float]:
        """Best scores to each position, the best path's ids, and what the second-best path loses."""
        begun, size = self.begun.get, len(word)
        best, second, back = [0.0] + [-math.inf] * size, [-math.inf] * (size + 1), [None] * (size + 1)
        for start in range(size):
            one, two = best[start], second[start]
            for end in range(start + 1, size + 1):
                piece = begun(word[start:end])
                if piece:
                    score, old = one + piece[0], best[end]
                    if score > old:
                        best[end], back[end] = score, (start, piece)
                        score = two + piece[0]
                        second[end] = score if score > old else old
                    elif score > second[end]:
                        second[end] = score
                elif piece is None:
                    break
            if word[start] not in self.pieces:
                _, score, ids = self.edges(word, start + 1)[-1]
                best[start + 1], second[start + 1], back[start + 1] = one + score, two + score, (start, (score, *ids))
        ids, at = [], size
        while at:
            at, piece = back[at]
            ids.extend(piece[:0:-1])
        return best, tuple(ids[::-1]), best[-1] - second[-1]

    def forward_all(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The words in a new order; what each one's second-best path loses, its best score, its number of ids; all ids.

        The pass runs over all words at once, character by character.  Long words
        and words with characters that are no pieces take :meth:`forward`.
        """
        plain = self.pieces.keys()
        short = [w for w in words if len(w) <= LONG_WORD and plain >= set(w)]
        others = list(set(words).difference(short)) if len(short) < len(words) else []
        single = [(loss, best[-1], ids) for best, ids, loss in map(self.forward, others)]
        alone = [np.array([r[0] for r in single]), np.array([r[1] for r in single]),
                 np.array([len(r[2]) for r in single], np.int64), np.array([i for r in single for i in r[2]], np.int32)]
        if not short:
            return others, *alone
        sizes = np.array([len(w) for w in short])
        last = np.cumsum(sizes + 1) - 1          # a word of n characters has n + 1 positions
        first = last - sizes
        codes = np.frombuffer("\0".join([*short, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        starts, ends, pieces, groups = self._matches(codes, first, sizes)
        best, second = np.full(len(codes), -np.inf), np.full(len(codes), -np.inf)
        back = np.zeros(len(codes), np.int64)
        best[first] = 0.0
        for a, b in zip(groups, groups[1:]):     # in a group no two pieces end at the same position
            start, end, own = starts[a:b], ends[a:b], self._score[pieces[a:b]]
            score, old = best[start] + own, best[end]
            better = score > old
            second[end] = np.maximum(second[end], np.where(better, np.maximum(second[start] + own, old), score))
            best[end] = np.where(better, score, old)
            back[end[better]] = np.arange(a, b)[better]
        live, at, steps = np.arange(len(short)), last, []
        while len(live):
            taken = back[at]
            steps.append((live, self._id[pieces[taken]]))
            more = starts[taken] > first[live]
            live, at = live[more], starts[taken][more]
        owner, ids = (np.concatenate(column[::-1]) for column in zip(*steps))
        together = best[last] - second[last], best[last], np.bincount(owner), ids[np.argsort(owner, kind="stable")]
        return short + others, *map(np.concatenate, zip(together, alone))

    def _matches(self, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end and trie node of every piece in the words, and where groups of equal start and length begin."""
        start = np.flatnonzero(codes)
        depth = start - np.repeat(first, sizes)
        node, found = np.zeros(len(start), np.int64), []
        for length in range(1, self.longest + 1):
            key = node << 21 | codes[start + length - 1]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            hit = self._keys[at] == key
            start, depth, node = start[hit], depth[hit], self._leads[at[hit]]
            whole = self._id[node] >= 0
            found.append((start[whole], start[whole] + length, node[whole], depth[whole] * self.longest + length))
        start, end, node, group = (np.concatenate(column) for column in zip(*found))
        order = np.argsort(group.astype(np.int16), kind="stable")
        cuts = np.flatnonzero(np.diff(group[order])) + 1
        return start[order], end[order], node[order], np.array([0, *cuts, len(order)])

    def n_best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best (score, ids) of a word, best first."""
        best, order, found = self.forward(word)[0], count(), []
        heap = [(-best[-1], next(order), len(word), 0.0, ())]
        while heap and len(found) < n:
            _, _, at, done, ids = heapq.heappop(heap)
            if not at:
                found.append((done, ids))
                continue
            for start, score, own in self.edges(word, at):
                heapq.heappush(heap, (-(done + score + best[start]), next(order), start, done + score, own + ids))
        return found


class Segmenter:
    """The ``n`` best segmentations of texts, with a bounded memory of words."""

    def __init__(self, lattice: Lattice, n: int):
        self.lattice, self.n = lattice, n
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.others: dict[str, list] = {}
        self._loss, self._score = np.zeros(0), np.zeros(0)
        self._size, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _learn(self, words: set[str]) -> None:
        if len(self.known) + len(words) > KEPT_WORDS:
            self._forget()
        new, *found = self.lattice.forward_all(list(words.difference(self.known)))
        self.known.update(zip(new, count(len(self.known))))
        held = self._loss, self._score, self._size, self._ids
        self._loss, self._score, self._size, self._ids = map(np.concatenate, zip(held, found))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[list[tuple[float, int, list]]]]:
        """The best ids of all texts, where each text's begin and end, and for each text its ranked segmentations.

        Each of those has a score, a number of pieces and the words whose ids differ from the best one's.
        """
        split = [self.lattice.words(text) for text in texts]
        self._learn(set(chain.from_iterable(split)))
        cuts = np.cumsum([0, *map(len, split)])
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, cuts[-1])
        size = self._size[at]
        ends = np.concatenate([[0], np.cumsum(size)])
        begin = np.cumsum(self._size)[at] - size
        ids = self._ids[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        loss, score = self._loss[at], self._score[at]
        ranked = [self._rank(words, loss[a:b], math.fsum(score[a:b].tolist()), size[a:b])
                  for words, a, b in zip(split, cuts, cuts[1:])]
        return ids, ends[cuts], ranked

    def _rank(self, words: list[str], losses: np.ndarray, total: float, sizes: np.ndarray
              ) -> list[tuple[float, int, list[tuple[int, tuple[int, ...]]]]]:
        results, more = [(0.0, 0, [])], self.n - 1
        if 0 < more < len(losses):
            near = np.flatnonzero(losses <= np.partition(losses, more - 1)[more - 1])
        else:
            near = np.arange(len(losses))
        for at in near[np.argsort(losses[near], kind="stable")][:more].tolist():
            if losses[at] == math.inf:
                break
            word = words[at]
            if word not in self.others:
                self.others[word] = self.lattice.n_best(word, self.n)
            first = self.others[word][0][0]
            changed = [(lost + first - score, extra + len(own) - int(sizes[at]), changes + [(at, own)])
                       for lost, extra, changes in results for score, own in self.others[word][1:]]
            results = heapq.nsmallest(self.n, results + changed, key=lambda r: r[0])
        pieces = int(sizes.sum())
        return [(total - lost, pieces + extra, sorted(changes)) for lost, extra, changes in results]


@lru_cache(maxsize=2)
def lattice_of(model: bytes) -> Lattice:
    return Lattice(model)


RANKED = "array<struct<score:double,n_pieces:bigint,changes:array<struct<word:bigint,ids:array<int>>>>>"


def segment_texts(docs: DataFrame, text: str = "text", n: int = 3, model: bytes | None = None) -> DataFrame:
    """``docs`` without its text, with ``ids`` of the best segmentation and ``ranked``, the ``n`` best.

    An entry of ``ranked`` has the segmentation's score, its number of pieces
    and the words (counted from 0, as :meth:`Lattice.words` cuts the text)
    whose ids differ from the best one's.  Texts with fewer segmentations have
    fewer entries; a null or empty text has one without pieces.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")
    change = pa.list_(pa.struct([("word", pa.int64()), ("ids", pa.list_(pa.int32()))]))
    kind = pa.list_(pa.struct([("score", pa.float64()), ("n_pieces", pa.int64()), ("changes", change)]))
    held: dict[str, Segmenter] = {}

    def measure(column: pa.Array) -> list:
        segment = held.setdefault("task", Segmenter(lattice_of(model), n))
        ids, ends, ranked = segment(column.cast(pa.string()).to_pylist())
        rows = [[{"score": s, "n_pieces": p, "changes": [{"word": w, "ids": own} for w, own in c]}
                 for s, p, c in entries] for entries in ranked]
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), pa.array(rows, kind)]

    return tx.map_text(docs, text, "ids array<int>, ranked " + RANKED, measure)


def spelled_pieces(model: bytes) -> pa.Array:
    """The bytes that each piece stands for, and none for the id after the last."""
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
    return pa.array([*(bytes.fromhex(name[3:5]) if sp.is_byte(i) else name.replace(SPACE, " ").encode()
                       for i, name in enumerate(names)), b""], pa.binary())


def decode_lists(lists: pa.ListArray, spelled: pa.Array) -> pa.Array:
    """The UTF-8 texts that lists of ids stand for."""
    ids, nothing = lists.flatten(), len(spelled) - 1
    known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, nothing))
    pieces = spelled.take(pc.if_else(pc.fill_null(known, False), ids, nothing))
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces), b"")
    texts = pc.binary_replace_slice(texts, 0, 1, b"")  # the space before the first word
    return pc.if_else(lists.is_valid(), texts, None)


def decode_pieces(rows: DataFrame, ids: str = "ids", text: str = "text", model: bytes | None = None) -> DataFrame:
    """``rows`` with the text that each list of ids stands for, in place of a column of that name.

    A null list gives a null text.  Null ids and those outside the vocabulary
    stand for nothing; bytes that form no character become U+FFFD.
    """
    spelled = spelled_pieces(model or tokenizer_file("piece_bpe_32k.model"))
    rows = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c != text or c == ids])
    kept = [f for f in rows.schema if f.name != text]
    names = rows.columns
    at = names.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = np.asarray(batch.column(at).offsets)[:-1] // JOINED_PIECES
            cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                part = batch.slice(a, b - a)
                columns = [part.column(i) for i, name in enumerate(names) if name != text]
                yield pa.RecordBatch.from_arrays([*columns, decode_lists(part.column(at), spelled)],
                                                 [*(f.name for f in kept), text])

    decoded = rows.mapInArrow(run, StructType([*kept, StructField(text, BinaryType())]))
    return decoded.withColumn(text, F.make_valid_utf8(F.col(f"`{text}`").cast("string")))


def document_segmentations(spark, root: str) -> DataFrame:
    """The three best segmentations of every document, and whether decoding the best gives its text back."""
    mark = lambda text: F.xxhash64(F.coalesce(text, F.lit("")))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", mark(F.col("text")).alias("mark"))
    return decode_pieces(segment_texts(docs)).select(
        "doc_id", "ids", "ranked", (mark(F.col("text")) == F.col("mark")).alias("restored"))
