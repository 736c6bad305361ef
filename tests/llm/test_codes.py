"""Packed token files, vector codes and the manifest against plain versions. All rows are made up."""

import hashlib
import io
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ticketlake.llm import manifest
from ticketlake.llm.arrays import text_blocks
from ticketlake.llm.manifest import folded_root, leaf_digest, merkle_proofs
from ticketlake.llm.tokenfiles import TokenFile, TokenFileWriter, pack_block, read_token_files, unpack_block, write_token_files
from ticketlake.llm.vectorcodes import encode_vectors, learn_codebooks, nearest, walsh
from ticketlake.llm.wordids import WordEncoder, read_tokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return read_tokenizer()


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    whole = Tokenizer.from_str(tokenizer)
    return lambda text: whole.encode(text or "", add_special_tokens=False).ids


def test_ids_are_those_of_whole_texts(tokenizer, plain_ids):
    rng = random.Random(5)
    signs = ["a", "é", "à", " ", "  ", "\n", " ", "　", " ", "'s", "1", "!", ",", "日", "<|endoftext|>", "\x1c", "\t", "x y"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(500)]
    texts += [None, "", " ", "word " * 50_000]
    encoder = WordEncoder(tokenizer)
    for _ in range(2):  # the second time from memory
        ((data, at),) = text_blocks(pa.array(texts), 1 << 30)
        ids, ends = encoder.encode(data, at, 7)
        found = [part.tolist() for part in np.split(ids, ends[:-1])]
        assert found == [[*plain_ids(t), 7] for t in texts]


@pytest.mark.parametrize("n", [1, 7, 4096])
def test_blocks_round_trip(n):
    rng = np.random.default_rng(n)
    for ids in (np.full(n, 9), rng.integers(0, 50_000, n), np.where(rng.random(n) < 0.02, 2**32 - 1, rng.integers(100, 120, n))):
        ids = ids.astype(np.uint32)
        assert (unpack_block(memoryview(pack_block(ids)), n) == ids).all()
    # Few large values don't widen the others.
    assert len(pack_block(ids)) < 2 * n + 20


def test_ranges_of_a_file(tmp_path):
    rng = np.random.default_rng(1)
    ids = rng.integers(0, 50_000, 300_000).astype(np.uint32)
    ends = np.sort(rng.integers(0, len(ids) + 1, 99))
    buffer = io.BytesIO()
    out = TokenFileWriter(buffer)
    out.add(pa.array([None, *range(99)]), ids, np.append(ends, len(ids)))
    assert out.finish() == (100, len(ids))
    file = TokenFile(pa.BufferReader(buffer.getvalue()))
    assert file.doc_ids.to_pylist() == [None, *range(99)] and file.ends[-1] == len(ids)
    for a, b in ((0, 0), (0, len(ids)), (4095, 4097), (299_999, 300_000), (5000, 20_000)):
        assert (file.ids(a, b) == ids[a:b]).all()


def test_files_of_a_table(spark, tmp_path, tokenizer, plain_ids):
    rows = [(9, "last one", "x"), (None, "no id", "x"), (3, None, None), (5, "", None), (4, "same", None), (4, "same", None), (4, "other", None)]
    rows.append((7, "very long text " * 100_000, None))
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string"), f"{tmp_path}/a", tokenizer, 2)
    found = read_token_files(spark, f"{tmp_path}/a").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 3, 4, 4, 4, 5, 7, 9]
    texts, start = {}, 0
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids[-1] == 2
        texts.setdefault(r.doc_id, []).append(ids[:-1])
        start += len(ids)
    for doc_id in {r[0] for r in rows}:
        assert sorted(texts[doc_id]) == sorted(plain_ids(t) for i, t, _ in rows if i == doc_id)
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/b", tokenizer, 2)
    assert read_token_files(spark, f"{tmp_path}/b").count() == 0


def test_nearest_entries():
    rng = np.random.default_rng(2)
    assert walsh(np.array([[1, 2, 3]])).tolist() == [[6, 0, -4, 2]]
    for width in (1, 3, 4, 8):
        parts, book = rng.integers(-3, 4, (500, width)), rng.integers(-3, 4, (40, width))
        far = ((parts[:, None] - book) ** 2).sum(axis=2)
        entry, distance = nearest(parts, book)
        assert (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def test_vector_codes(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(32)], "x") for i in range(100)]
    rows += [(100, None, "x"), (101, [None] * 32, None), (102, [float("nan")] * 32, None), (103, [float("inf")] * 32, None)]
    rows += [(104, [0.5] * 5, None), (104, [0.5] * 5, None), (None, [1e300] * 32, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string")
    books = learn_codebooks(vectors, entries=16)
    found = encode_vectors(vectors, books).collect()
    assert len(found) == 103 and {r.vec_id for r in found} == {*range(100), 104, None}
    # The same in plain whole numbers, without the extreme vector's limits.
    kept = [np.floor(256 * np.array([*v, *[0.0] * (32 - len(v))])) for i, v, _ in rows if i is not None and (i < 100 or i == 104)]
    for r in found:
        if r.vec_id is not None and r.vec_id < 100:
            parts = kept[r.vec_id].reshape(16, 1, 2)
            far = ((parts - books.entries) ** 2).sum(axis=2)
            assert r.code == bytes(far.argmin(axis=1).tolist()).hex() and r.error == far.min(axis=1).sum()
    close = next(r for r in found if r.vec_id == 5)
    assert ((256 * books.decode(close.code) - kept[5]) ** 2).sum() == close.error
    again = learn_codebooks(vectors.repartition(5), entries=16)
    assert again.sha256() == books.sha256()
    empty = vectors.limit(0)
    assert encode_vectors(empty, learn_codebooks(empty)).count() == 0


def test_codebooks_move_to_rounded_means(spark):
    rows = [(1, [0.0]), (2, [1.0]), (3, [1.0]), (4, [-1.0 / 256]), (5, [2.0 / 256])]
    books = learn_codebooks(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=1, entries=2, rounds=1)
    assert books.entries.ravel().tolist() == [0, 256]
    rows[4] = (5, [-2.0 / 256])
    books = learn_codebooks(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), parts=1, entries=2, rounds=1)
    assert books.entries.ravel().tolist() == [-1, 256]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [[1], [17], [1, 16, 257, 0, 300], [4097, 2]])
def test_manifest(spark, sizes):
    rows = [(i, None if s == 1 else f"s{s}", "x") for s, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(rows)
    leaves = spark.createDataFrame(rows, "id long, source string, root string").withColumn("leaf", leaf_digest("id", "source"))
    found = merkle_proofs(leaves, "source", "id").withColumn("again", folded_root("leaf", "path")).collect()
    assert len(found) == len(rows)

    def value(v):
        return "-" if v is None else f"{len(str(v))}:{v}"

    by_source = {}
    for i, source, _ in sorted(rows, key=lambda r: r[0]):
        by_source.setdefault(source, []).append(sha(value(i) + value(source)))
    subroots = {s: plain_root(nodes) for s, nodes in by_source.items()}
    root = plain_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, s))])
    assert all((r.subroot, r.root, r.again) == (subroots[r.source], root, root) for r in found)


def test_manifest_of_odd_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, None), (2, "é")]
    leaves = spark.createDataFrame(rows, "id long, source string").withColumn("leaf", leaf_digest("id", "source"))
    found = merkle_proofs(leaves, "source", "id").select("root", folded_root("leaf", "path").alias("again")).collect()
    assert len(found) == 5 and len({r.root for r in found} | {r.again for r in found}) == 1
    assert merkle_proofs(leaves.limit(0), "source", "id").count() == 0
    assert manifest.SPAN == manifest.FAN**manifest.LEVELS
