"""Byte-level encoding and token alignment against plain versions, on made-up odd texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from costshare.llm import alignment, byte_bpe

RNG = random.Random(8)
SIGNS = [*"abcdeé ñ\n\t '.,!?0123 Σß▁<s>", "\x85", "\x1c", "中", "😀", "\U000323b5", "՘", "\x00"]
TEXTS = [None, "", " ", "\n \n", "it's  we'll", "<|endoftext|> <s></s>", "a▁b", "é" * 3000 + " " * 3000, "x" * 20000, "tea and milk", "tea and milk"] + [
    "".join(RNG.choices(SIGNS, k=RNG.randint(1, 60))) for _ in range(400)
]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, long and repeated texts, with columns named like those that the operators use."""
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, _row string").repartition(3).cache()


def test_byte_bpe_equals_tiktoken(odd):
    tokens = byte_bpe.read_ranks(byte_bpe.vocabulary_path())
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode() and r._row == "kept"


def test_byte_bpe_of_no_rows_and_no_ids(spark, odd):
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(odd.limit(0))).count() == 0
    nothing = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [r.decoded for r in byte_bpe.decode_ids(nothing).collect()] == [b"", b""]


def test_a_token_that_no_merges_reach_is_still_found(tmp_dir):
    import base64

    path = f"{tmp_dir}/ranks"
    tokens = [bytes([i]) for i in range(256)] + [b"abc"]
    with open(path, "wb") as f:
        f.writelines(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens))
    coder = byte_bpe.PieceEncoder(path, byte_bpe.newest_letters())
    assert [x.tolist() for x in coder.encode(["abc", "abcd", None])] == [[256], [97, 98, 99, 100], []]


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(5)
    for shape in ((7, 9, 5), (1, 1, 1), (4, 0, 3), (30, 20, 40)):
        a, b = rng.random(shape[:2]) < 0.3, rng.random(shape[1:]) < 0.3
        sparse = lambda m: alignment.Rows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1])
        expected = a.astype(int) @ b.astype(int)
        for block in (1, 1000):
            got = np.zeros_like(expected)
            for i, j, n in alignment.row_product(sparse(a), sparse(b), block):
                got[i, j] = n
            assert (got == expected).all()
        turned = sparse(a).transposed(shape[1])
        assert turned.starts.tolist() == sparse(a.T).starts.tolist() and turned.columns.tolist() == sparse(a.T).columns.tolist()


def walk(aligner, library, text):
    """Groups and linked ids of one text, found by walking along both token lists."""
    sides = []
    for table, ids in ((aligner.a_bytes, library.encode(f" {text}", add_special_tokens=False).ids), (aligner.b_bytes, aligner.b.encode(text or ""))):
        spelled = [table[i].as_py() for i in ids]
        if not text or b"".join(spelled) != f" {text}".encode():
            return [], []
        sides.append(list(zip(ids, np.cumsum([len(s) for s in spelled]).tolist())))
    groups, links, (a, b) = [([], [])], [], sides
    while a:
        links.append((a[0][0], b[0][0]))
        end_a, end_b = a[0][1], b[0][1]
        if end_a <= end_b:
            groups[-1][0].append(a.pop(0)[0])
        if end_b <= end_a:
            groups[-1][1].append(b.pop(0)[0])
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1], links


def test_alignment_equals_a_walk_along_both_token_lists(odd):
    folder = os.environ["TOKENIZER_DIR"]
    aligner = alignment.Aligner(f"{folder}/{alignment.BYTE_VOCABULARY}", f"{folder}/{alignment.PIECE_VOCABULARY}")
    library = Tokenizer.from_file(f"{folder}/{alignment.BYTE_VOCABULARY}")
    library.encode_special_tokens = True
    expected = {i: walk(aligner, library, t) for i, t in enumerate(TEXTS)}
    assert not expected[6][0] and expected[5][0]
    counts = Counter(link for _, links in expected.values() for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    aligned = alignment.align_texts(odd)
    rows = alignment.score_links(aligned.select("*", "alignment.links")).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        groups, links = expected[r.doc_id]
        ids = lambda side: ",".join(map(str, side))
        assert r.alignment.groups == ";".join(f"{ids(a)}|{ids(b)}" for a, b in groups) and r._row == "kept"
        assert (r.alignment.n_a, r.alignment.n_b, r.alignment.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert r.alignment.n_shared == sum(len(a) * len(b) for a, b in groups)
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(counts[k] == most[k[1]] for k in links), sum(counts[k] for k in links))


def test_alignment_of_no_rows(odd):
    aligned = alignment.align_texts(odd.limit(0))
    assert alignment.score_links(aligned.select("*", "alignment.links")).count() == 0
