"""Token ids, the Hilbert curve and exact packing."""

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from shelfwise.llm.packing import hilbert_key, pack_documents
from shelfwise.llm.tokens import encoding, tokenizer_file

TEXTS = ["", None, "Hello  world\n\n x", "é'll 日本語 <|endoftext|> 12345   ", "a" * 9000, "word and " * 4000,
         "tab\tand\x0b\x00 null \U0001f600", " "] + ["same text " * 30] * 40


def test_ids_equal_the_tokenizers_library():
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder = encoding(tokenizer_file())
    for text in filter(None, TEXTS):
        assert coder.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_curve_visits_every_cell_by_single_steps():
    for dims, bits in ((2, 3), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_key(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        path = cells[np.argsort(keys)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_pieces_rebuild_every_document_without_padding(spark):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    got = pack_documents(df, "doc_id", length=256).collect()
    coder = encoding(tokenizer_file())
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        pieces = sorted(docs[i], key=lambda r: r.start)
        want = coder.encode(text or "", allowed_special="all") + [1]
        assert [x for r in pieces for x in np.frombuffer(r.tokens, "<u4")] == want
        assert all(r.doc_tokens == len(want) and r.length * 4 == len(r.tokens) for r in pieces)
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        size = sum(r.length for r in pieces)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert size <= 256 and size & (size - 1) == 0


def test_repeated_and_missing_keys(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in pack_documents(df, "doc_id").collect() if r.start == 0) == [0, 1, 1]
    assert pack_documents(df.limit(0), "doc_id").count() == 0
