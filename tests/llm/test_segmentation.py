"""N-best segmentation against all paths, and decoding as an exact round trip."""

import math
import random

import pyarrow as pa
import pytest

from shelfwise.llm.segmentation import (SPACE, Lattice, Segmenter, decode_lists, decode_pieces, document_segmentations,
                                        segment_texts, spelled_pieces)
from shelfwise.llm.tokens import tokenizer_file

TEXTS = ["the cat", "a  b", " x", "né \U0001f600 日本", "l1\nl2 \n", "Hello, world! ab", "", "\x00\t z ", "   "]


@pytest.fixture(scope="module")
def lattice():
    return Lattice(tokenizer_file("piece_bpe_32k.model"))


def decoded(*lists):
    spelled = spelled_pieces(tokenizer_file("piece_bpe_32k.model"))
    return [text.decode() for text in decode_lists(pa.array(lists, pa.list_(pa.int32())), spelled).to_pylist()]


def every_path(lattice, text):
    """(score, ids) of all segmentations, without cutting the text into words."""
    text = (SPACE + text).replace(" ", SPACE)
    paths = [[(0.0, ())]]
    for end in range(1, len(text) + 1):
        paths.append([(score + own, ids + more) for start, own, more in lattice.edges(text, end)
                      for score, ids in paths[start]])
    return sorted(paths[-1], key=lambda p: -p[0])


def test_best_segmentations_match_all_paths(lattice):
    rng = random.Random(4)
    segment = Segmenter(lattice, 5)
    for text in ["the cat", "a  b", "né ox", "l1\nl2", "I am"] + ["".join(rng.choices("the an", k=8)) for _ in range(12)]:
        want = every_path(lattice, text)
        ids, _, (ranked,) = segment([text])
        assert len(ranked) == min(5, len(want))
        assert all(math.isclose(r[0], w[0]) for r, w in zip(ranked, want))
        words = [lattice.forward(w)[1] for w in lattice.words(text)]
        for score, size, changes in ranked:
            spelled = sum((dict(changes).get(i, own) for i, own in enumerate(words)), ())
            assert len(spelled) == size and decoded(spelled) == [text]
            assert any(math.isclose(score, s) and spelled == w for s, w in want)


def test_round_trip(lattice):
    ids, ends, _ = Segmenter(lattice, 2)(TEXTS)
    assert decoded(*(ids[a:b].tolist() for a, b in zip(ends, ends[1:]))) == TEXTS


def test_words_scored_together_match_single_ones(lattice):
    rng = random.Random(8)
    words = {"".join(rng.choices("▁aetnioéç$0日\U0001f600", k=rng.randint(1, 45))) for _ in range(3000)}
    order, losses, scores, sizes, ids = lattice.forward_all(list(words))
    assert set(order) == words and not lattice.forward_all([])[0]
    ends = sizes.cumsum()
    for word, loss, score, size, end in zip(order, losses, scores, sizes, ends):
        best, own, lost = lattice.forward(word)
        assert (loss, score, tuple(ids[end - size:end].tolist())) == (lost, best[-1], own)


def test_table_with_odd_rows(spark, lattice):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, None, 1), (3, TEXTS[3], 2), (99, "word " * 30000, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = segment_texts(df).collect()
    assert len(got) == len(rows)
    for r in got:
        text = TEXTS[r.doc_id] if r.doc_id is not None and r.doc_id < 99 else "" if r.doc_id is None else rows[-1][1]
        assert decoded(r.ids) == [text] and r.ranked[0].n_pieces == len(r.ids) and not r.ranked[0].changes
        assert [x.score for x in r.ranked] == sorted((x.score for x in r.ranked), reverse=True)
    assert segment_texts(df.limit(0)).count() == 0


def test_decoding_a_column(spark, lattice):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(90, "word " * 300000, None)]
    coded = segment_texts(spark.createDataFrame(rows, "doc_id long, text string, other string"))
    got = {r.doc_id: (r.text, r.other) for r in decode_pieces(coded).collect()}
    assert got == {i: (t, o) for i, t, o in rows}
    word = lattice.names.index(SPACE + "the")
    odd = [(1, None), (2, []), (3, [word, None, -1, 10**6, word]), (4, [word, lattice.bytes[0xC3]])]
    got = decode_pieces(spark.createDataFrame(odd, "key int, ids array<int>"), text="out.put").collect()
    assert {r.key: r["out.put"] for r in got} == {1: None, 2: "", 3: "the the", 4: "the\ufffd"}
    assert decode_pieces(coded.limit(0)).count() == 0


def test_documents_are_restored(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = document_segmentations(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and all(r.restored for r in got)
