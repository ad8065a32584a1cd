"""Filter audits, source mixes and whitened vectors against plain Python over whole tables."""

import os
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cargolens.llm.filter_audit import audit_filters, difference, union
from cargolens.llm.queries import filter_interactions, mixed_documents, whitened_embeddings
from cargolens.llm.source_mix import mix_sources
from cargolens.llm.whitening import Spectrum, secular_roots, whiten


def rows_of(data_dir, name):
    return pq.read_table(os.path.join(data_dir, "odd", f"{name}.parquet")).to_pylist()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --- filter audit


def test_merges_of_sorted_lists_match_sets():
    draw = np.random.default_rng(3)
    for size in (0, 1, 50, 30_000):
        lists = [np.unique(draw.integers(0, 100_000, n)) for n in (size, size // 3, 7, 0)]
        assert union(lists).tolist() == sorted(set().union(*map(set, map(np.ndarray.tolist, lists))))
        assert difference(lists[0], lists[1]).tolist() == sorted(set(lists[0].tolist()) - set(lists[1].tolist()))


def plain_audit(parts, fails, marks):
    """``parts``, ``fails`` and ``marks`` by document; every order applied one filter at a time."""
    found, names = {}, sorted(fails[0]) if fails else []
    for part in set(parts):
        members = [i for i, p in enumerate(parts) if p == part]
        total = Counter()
        for order in permutations(names):
            left = set(members)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if fails[i][name]}
                left -= removed
                total[name] += len(removed)
                alone = sum(fails[i][name] and sum(fails[i].values()) == 1 for i in members)
                found[part, "".join(order), step] = [len(left), len(removed), sum(fails[i][name] for i in members) - len(removed), alone,
                                                     *(sum(marks[i][m] for i in removed) for m in sorted(marks[0]))]
        for key, counts in found.items():
            if key[0] == part:
                counts.append(total[key[1][key[2] - 1]])
    return found


def test_filter_interactions_match_plain_filtering(spark, data_dir):
    docs, labels = rows_of(data_dir, "documents"), rows_of(data_dir, "labels")
    good = {r["doc_id"] for r in labels if r["quality"] == 1}
    toxic = {r["doc_id"] for r in labels if r["toxic"] == 1}
    first = {}
    for d in docs:
        first[d["text"] or ""] = min(d["doc_id"], first.get(d["text"] or "", d["doc_id"]))
    fails = []
    for d in docs:
        text, words = d["text"] or "", words_of(d["text"])
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                      "E": d["doc_id"] > first[text]})
    marks = [{"good_lost": d["doc_id"] in good, "toxic_lost": d["doc_id"] in toxic} for d in docs]
    expected = plain_audit([d["lang"] or "" for d in docs], fails, marks)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = filter_interactions(spark, os.path.join(data_dir, "odd")).collect()
    assert len(found) == len(expected)
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in found} == expected


def test_audit_keeps_parts_without_failures_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([("a", 1), ("a", None), ("b", 5), (None, 0), (None, 0)], "part string, n int")
    audit = lambda rows: audit_filters(rows, {"X": F.col("n") == 0, "Y": F.col("n") < 2}, {"one": F.col("n") == 1}, F.col("part")).collect()
    found = {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.one, r.shapley) for r in audit(docs)}
    assert len(found) == 12
    assert found["b", "XY", 2] == (1, 0, 0, 0, 0, 0)
    assert found["a", "YX", 1] == (1, 1, 0, 1, 1, 2)
    assert found["", "XY", 1] == (0, 2, 0, 0, 0, 2) and found["", "XY", 2] == (0, 0, 2, 0, 0, 2)
    assert audit(docs.limit(0)) == []


# --- source mix


def plain_targets(sizes, weights, share, passes=2):
    """Deal the budget by weight and reshare what exceeds a source's most, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, capped = share * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        left = budget - sum(passes * sizes[s] for s in capped)
        target = {s: passes * sizes[s] if s in capped else left * weight[s] / sum(weight[f] for f in free) for s in order}
        above = {s for s in free if target[s] > passes * sizes[s]}
        if not above:
            return target
        capped |= above


def check_mix(found, docs, targets):
    assert len(found) == len(docs)
    sizes, taken = Counter(), Counter()
    source_of = {d["doc_id"]: d["source"] for d in docs}
    assert Counter((r.doc_id, r.size) for r in found) == Counter((d["doc_id"], len(words_of(d["text"]))) for d in docs)
    for row in found:
        assert 0 <= row.taken <= 2 * row.size
        sizes[source_of[row.doc_id]] += row.size
        taken[source_of[row.doc_id]] += row.taken
    for row in found:
        source = source_of[row.doc_id]
        assert row.source_size == sizes[source] and row.target == pytest.approx(targets[source])
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1 + len(targets)


def test_mixed_documents_reach_their_targets(spark, data_dir):
    docs = rows_of(data_dir, "documents")
    sizes = Counter()
    for d in docs:
        sizes[d["source"]] += len(words_of(d["text"]))
    folder = os.path.join(data_dir, "odd")
    found = mixed_documents(spark, folder).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixed_documents(spark, folder).collect()))
    check_mix(found, docs, plain_targets(sizes, [5, 2, 1], 1.5))


def test_mix_with_one_huge_source_and_document(spark):
    """A source with most of the words, one very long document, sources without words, repeated rows."""
    texts = [("big", "w " * 50)] * 200 + [("big", "x " * 30_000), ("b", "y"), ("c", None), (None, "z " * 40), ("É", " \n"), ("d", "v " * 9)]
    docs = [{"doc_id": i, "source": s, "text": t} for i, (s, t) in enumerate(texts)]
    table = spark.createDataFrame([(d["doc_id"], d["source"], d["text"], 0) for d in docs], "doc_id long, source string, text string, size int")
    sizes = Counter()
    for d in docs:
        sizes[d["source"]] += len(words_of(d["text"]))
    for weights, share in (([5, 2, 1], 1.5), ([1], 0.01), ([1, 3], 2.0)):
        check_mix(mix_sources(table, weights, share).collect(), docs, plain_targets(sizes, weights, share))
    assert mix_sources(table.limit(0), [1], 1.5).collect() == []
    assert [r.taken for r in mix_sources(table.where("source = 'É'"), [1], 1.5).collect()] == [0]


# --- whitening


def test_secular_roots_are_eigenvalues():
    draw = np.random.default_rng(1)
    for _ in range(100):
        poles = np.unique(draw.random(draw.integers(1, 20))) * 10.0 ** draw.integers(-3, 6)
        weights = draw.random(len(poles)) ** 6 * 10.0 ** draw.integers(-4, 4) + 1e-9 * poles[-1]
        roots = poles - np.diagonal(secular_roots(poles, weights))
        half = np.sqrt(weights)
        assert roots == pytest.approx(np.linalg.eigvalsh(np.diag(poles) + np.outer(half, half)), rel=1e-8, abs=1e-8 * roots[-1])


def test_spectra_of_parts_combine_to_that_of_all_rows():
    rows = np.random.default_rng(2).normal(size=(300, 12)) @ np.diag([0, 0, 1, 1, 2, 3, 4, 5, 6, 7, 8, 90]) + 1e4
    parts = [Spectrum.empty(12) for _ in range(3)]
    for i, row in enumerate(rows):
        parts[i % 7 % 3].add_row(row)
    for other in parts[1:]:
        parts[0].add_spectrum(other)
    centred = rows - rows.mean(0)
    restored = parts[0].axes * parts[0].values @ parts[0].axes.T
    assert np.abs(restored - centred.T @ centred).max() < 1e-9 * parts[0].values[-1]


def check_whitened(found, vectors, components, id_col="vec_id"):
    """``vectors``: id to list of whole numbers; ``found``: rows of all its components."""
    x = np.array(list(vectors.values()), object)
    n, sums = len(x), x.sum(0)
    centred = ((n * x - sums) / n).astype(float)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == n * components and {r.n for r in found} == {n}
    by_id = {}
    for row in found:
        by_id.setdefault(row[id_col], {})[row.component] = row
    deviations = dict(zip(vectors, ((n * x - sums) ** 2).sum(1)))
    assert all(row.deviation == deviations[row[id_col]] for row in found)
    whitened = np.array([[by_id[i][c + 1].whitened for c in range(components)] for i in vectors])
    expected = centred @ axes[:, :components] / np.sqrt(values[:components])
    signs = np.sign((whitened * expected).sum(0))
    assert np.abs(whitened * signs - expected).max() < 1e-6
    assert np.abs(whitened.T @ whitened / n - np.eye(components)).max() <= found[0].identity_error + 1e-9 < 1e-6
    first = next(iter(by_id.values()))
    assert [first[c + 1].explained for c in range(components)] == pytest.approx(values[:components] / values.sum())


def test_whitened_embeddings_match_a_dense_eigendecomposition(spark, data_dir):
    vectors = {}
    for row in rows_of(data_dir, "embeddings"):
        entries = row["embedding"]
        if entries is not None and all(c is not None and np.isfinite(c) for c in entries):
            vectors[row["vec_id"]] = [int(np.floor(64 * np.float64(c))) + 1_000_000 for c in entries]
    check_whitened(whitened_embeddings(spark, os.path.join(data_dir, "odd")).collect(), vectors, 32)


def test_whitening_of_odd_vectors(spark):
    """Nulls, huge entries, other lengths, equal vectors and a dimension that never changes."""
    draw = np.random.default_rng(4)
    good = {i: [*map(int, draw.integers(-50, 50, 3) * [1, 9, 100] + 10**12), 7] for i in range(60)}
    odd = [(100, None), (101, []), (102, [1, None, 3, 4]), (103, [2**60, 1, 2, 3]), (104, [1, 2]), (105, [1, 2])]
    table = spark.createDataFrame([*good.items(), *odd], "vec_id long, vector array<long>").repartition(40)
    check_whitened(whiten(table).collect(), good, 3)
    assert whiten(table.where("vec_id >= 100")).collect() == [] and whiten(table.limit(0)).collect() == []
    assert whiten(table.where("vec_id = 5")).collect() == []
