"""Exact and near duplicates, and embedding links, against brute force. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest

from ticketlake.llm import nearcopies
from ticketlake.llm.components import connected_components
from ticketlake.llm.exact import mark_exact_duplicates, radix_groups
from ticketlake.llm.frames import working_tables
from ticketlake.llm.nearcopies import BANDS, mark_near_duplicates
from ticketlake.llm.neighbours import link_vectors

SCHEMA = "doc_id long, text string, kept string"


def words(seed, n=200):
    return [f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(n)]


def test_radix_groups_match_equality():
    rng = random.Random(3)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.choice((0, 1, 63, 64, 65, 130)))) for _ in range(300)]
    texts += [b"x" * 5000, b"x" * 5000, b"x" * 4999 + b"y"]
    assert radix_groups(texts).tolist() == [texts.index(t) for t in texts]
    assert radix_groups([]).tolist() == []


def test_exact_duplicates(spark):
    long = "Long " * 40000
    rows = [
        (1, "Same TEXT", "a"), (5, "same text", "b"), (5, "same text", "b"), (2, "É", None), (3, "é", None),
        (4, None, None), (6, "", None), (None, "", None), (7, long, None), (8, long + "x", None), (9, long.upper(), None),
    ]
    found = mark_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() >= {"doc_id", "text", "keep_id", "kept"}
    keep = {(r.doc_id, r.keep_id, r.group_size) for r in found}
    assert keep == {
        (1, 5, 3), (5, 5, 3), (2, 2, 1), (3, 3, 1), (4, 6, 3), (6, 6, 3), (None, 6, 3), (7, 9, 2), (9, 9, 2), (8, 8, 1)
    }
    # One row stays of each text, also where the id itself is repeated.
    assert sorted(r.doc_id for r in found if r.kept) == [2, 3, 5, 6, 8, 9]
    assert all(r.text_sha256 == hashlib.sha256((r.text or "").encode().lower()).hexdigest() for r in found)
    assert mark_exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates(spark):
    base = words(1)
    changed = [*base[:100], "other", *base[101:]]
    half = [*base[:100], *words(2, 100)]
    rows = [
        (10, " ".join(base), "x"), (11, "  ".join(changed).upper(), "x"), (12, " ".join(half), None),
        (13, " ".join(words(3)), None), (14, None, None), (15, "", None), (16, "?!", None), (17, "two words", None),
        (18, "Two words!", None), (13, " ".join(words(3)), None),
    ]
    rows += [(100 + i, " ".join([*words(4)[:150], f"n{i}", *words(4)[151:]]), None) for i in range(40)]
    found = mark_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    group = {r.doc_id: (r.group_id, r.group_rows) for r in found}
    assert group[10] == group[11] == (10, 2) and group[17] == group[18] == (17, 2)
    assert [group[i] for i in (12, 14, 15, 16)] == [(i, 1) for i in (12, 14, 15, 16)]
    assert all(group[100 + i] == (100, 40) for i in range(40))
    assert sorted(r.doc_id for r in found if r.kept) == [10, 12, 13, 14, 15, 16, 17, 100]
    assert mark_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    # Any two texts are a little less than similar; only 2 i and 2 i + 1 are near duplicates.
    passage = words(5, 600)
    texts = [" ".join([*passage, *words(1000 + i // 2, 30), *words(2000 + i, 42)]) for i in range(160)]
    found = mark_near_duplicates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: (r.group_id, r.group_rows) for r in found} == {i: (i - i % 2, 2) for i in range(160)}


def test_tables_of_near_duplicates_grow_with_the_texts(spark):
    # All texts are candidates of each other and hardly any are near duplicates.
    passage, folders = words(5, 600), []
    texts = [" ".join([*passage, *words(1000 + i // 2, 30), *words(2000 + i, 42)]) for i in range(160)]
    with working_tables(folders):
        mark_near_duplicates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA))
    assert folders and max(spark.read.parquet(f).count() for f in folders) <= 160 * BANDS


def test_near_duplicates_that_meet_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(nearcopies, "PIECE_BYTES", 150_000)
    passage = words(5, 600)
    texts = [" ".join([*passage, *words(1000 + i // 2, 30), *words(2000 + i, 42)]) for i in range(100)]
    # A group that fills pieces of its own, in the same places as the others.
    texts += [" ".join([*passage, *words(3000, 68), *words(4000 + i, 4)]) for i in range(60)]
    found = mark_near_duplicates(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)).collect()
    pairs = {i: (i - i % 2, 2) for i in range(100)}
    assert {r.doc_id: (r.group_id, r.group_rows) for r in found} == pairs | {i: (100, 60) for i in range(100, 160)}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_embedding_links(spark):
    rng = np.random.default_rng(5)
    centre = rng.normal(size=(60, 16))
    vectors = np.concatenate([centre + rng.normal(size=centre.shape) * s for s in (0.05, 0.1, 0.3)])
    rows = [(i, v.astype(np.float32).tolist(), i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), rows[5]]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert len(found) == 180 + 7
    data = np.array([r[1] for r in rows[:180]], float)
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    linked = (data @ data.T >= 0.93) & (np.arange(180)[:, None] % 3 == np.arange(180) % 3) & ~np.eye(180, dtype=bool)
    assert linked.any()
    part = np.arange(180)
    for _ in range(180):
        part = np.minimum(part, np.where(linked, part, 180).min(axis=1))
    for i in range(180):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), part[i], part[i] == i)
    assert all((r.n_links, r.component_id, r.kept) == (0, i, True) for i, r in found.items() if i >= 1000)


def test_links_between_groups_of_copies(spark):
    # Two groups, each of 200 equal vectors, at a cosine of 0.95.
    one, other = np.linalg.qr(np.random.default_rng(8).normal(size=(32, 2)))[0].T
    near = 0.95 * one + (1 - 0.95**2) ** 0.5 * other
    rows = [(i, (one if i < 200 else near).tolist(), 1) for i in range(400)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(i, 399, 0) for i in range(400)}


@pytest.mark.parametrize("schema", ["vec_id long, embedding array<float>, label int"])
def test_no_embeddings(spark, schema):
    assert link_vectors(spark.createDataFrame([], schema)).count() == 0
