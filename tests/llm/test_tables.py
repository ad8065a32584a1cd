"""Operators on whole tables against brute force, over rows made up for the test."""

import gzip
import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cargolens.llm.nearest import nearest_neighbours
from cargolens.llm.queries import page_verdicts
from cargolens.llm.simhash import near_duplicates, near_links
from cargolens.llm.url_reputation import host_reputation, judge_urls
from cargolens.llm.warc_archive import header_field, read_archive, save_warc, write_archive
from cargolens.operators.components import connected_components


def roots(nodes, linked):
    """Smallest node that each node reaches, by repeated sweeps."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def close_pairs(values, distance=3):
    prints = np.array(values, np.int64).view(np.uint64)
    return [(values[i], values[i + 1 + j]) for i in range(len(values))
            for j in np.flatnonzero(np.bitwise_count(prints[i + 1 :] ^ prints[i]) <= distance)]


@pytest.mark.parametrize("key_rows", [20_000, 3])
def test_links_connect_all_close_fingerprints(spark, key_rows):
    """Chains, a dense ball around one value, and pairs that differ in the sign bit."""
    draw, values = random.Random(5), set()
    for _ in range(200):
        value = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 3, 25])):
            values.add(value)
            for _ in range(draw.randint(1, 4)):
                value ^= 1 << draw.choice([63, draw.randrange(64)])
    values = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    links = near_links(spark.createDataFrame([(v,) for v in values], "print long"), 3, key_rows)
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = roots(values, close_pairs(values))
    assert {v: found.get(v, v) for v in values} == expected


def test_near_duplicates_match_brute_force(spark):
    base = [" ".join(random.Random(i).choices(["alpha", "beta", "gamma", "delta", "eta", "theta"], k=60)) for i in range(40)]
    texts = base + [t.upper() for t in base[:10]] + [t + " Omega" for t in base[:20]] + [None, "", " \n", "one", "One two"] + base[:1] * 50
    ids = [i if i != 7 else None for i in range(len(texts))]

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        return value - (1 << 64) * (value >> 63)

    prints = list(map(fingerprint, texts))
    group = roots(set(prints), close_pairs(sorted(set(prints))))
    first = {}
    for i, value in zip(ids, prints):
        if i is not None:
            first[group[value]] = min(first.get(group[value], i), i)
    df = spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts)], "doc_id long, text string, print string")
    found = sorted(map(tuple, near_duplicates(df).collect()), key=str)
    assert found == sorted(((i, p, first.get(group[p])) for i, p in zip(ids, prints)), key=str)
    assert near_duplicates(df.limit(0)).count() == 0


def test_nearest_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [*draw.normal(size=(300, 12)).tolist(), *[[1.0] * 12] * 60]  # many equal vectors: ties go to the smaller id
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, [1.0] * 12, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, tile string").repartition(5)
    found = sorted((r.query_id, r["rank"], r.id, r.distance) for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, 7).collect())
    table, expected = np.array(vectors), []
    for q in range(0, len(vectors), 20):
        distances = np.sqrt(((table - table[q]) ** 2).sum(1))
        near = [i for i in np.lexsort((np.arange(len(table)), distances)) if i != q][:7]
        expected += [(q, k + 1, int(i), distances[i]) for k, i in enumerate(near)]
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert np.allclose([f[3] for f in found], [e[3] for e in expected], rtol=1e-14, atol=0)
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_archive_gives_back_every_record(spark, tmp_path):
    page = "<p>" + "text\r\n\r\n" * 20
    rows = [(3, "http://a/\nb", page), (1, "http://b", page), (2, None, page), (4, "http://c", "short"), (5, "http://d", "short"),
            (6, "http://e", None), (7, "http://f", "é" * 80), (None, "http://g", page), (1, "http://b", page)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x"))
    write_archive(df, f"{tmp_path}/archive")
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4
    records = read_archive(spark, f"{tmp_path}/archive")
    field = lambda name: header_field(F.col("header"), name)
    found = records.select(field("WARC-Record-ID"), field("WARC-Type"), field("WARC-Refers-To"), "payload", "payload_digest").collect()
    urn = lambda i: None if i is None else f"<urn:page:{i}>"
    expected = []
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == page and i != 1
        expected.append((urn(i), "revisit" if revisit else "response", urn(1) if revisit else None, payload, hashlib.sha256(payload).hexdigest()))
    assert sorted(((a, b, c, bytes(d), e) for a, b, c, d, e in found), key=str) == sorted(expected, key=str)

    save_warc(records, f"{tmp_path}/warc")
    read = 0
    for path in Path(tmp_path, "warc").glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:  # a reader only needs the lengths that the headers state
            header, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert header.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
            data, read = rest[length + 4 :], read + 1
    assert read == len(rows)


def test_damaged_payload_fails(spark, tmp_path):
    digest = hashlib.sha256(b"right").hexdigest()
    spark.createDataFrame([(digest, "h")], "digest string, header string").write.parquet(f"{tmp_path}/headers")
    spark.createDataFrame([(digest, b"wrong")], "digest string, payload binary").write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="missing or damaged"):
        read_archive(spark, str(tmp_path)).collect()


def test_reputation_shrinks_towards_the_domain(spark):
    # Hosts and labels are made up for the test: one domain is bad throughout, the others are mostly good.
    rows = [(f"h{i}.spam.example", 1) for i in range(12) for _ in range(20)]
    rows += [(f"h{i}.site{i % 5}.example", int(j == 0)) for i in range(20) for j in range(20)]
    rows += [("new.spam.example", None), ("new.site1.example", None), ("one.site2.example", 1)]
    found = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert found["new.spam.example"].share > 0.8 > 0.3 > found["new.site1.example"].share
    assert found["one.site2.example"].share < 0.5, "one bad page doesn't make a bad host"
    assert all(0 <= r.lower <= r.share <= r.upper <= 1 for r in found.values())


def test_reputation_figures_match_a_plain_calculation(spark):
    """Hosts and labels made up for the test; each level's shares are worked out by hand."""
    draw, margin = random.Random(3), 1.645
    pages = [(f"h{h}.d{h % 4}.s{h % 2}", int(draw.random() < (h % 4) / 4 + 0.1)) for h in range(12) for _ in range(draw.randint(3, 30))]
    levels = {"suffix": lambda host: host.split(".")[-1], "domain": lambda host: ".".join(host.split(".")[-2:]), "host": lambda host: host}
    prior, share = {}, (sum(bad for _, bad in pages) + 1) / (len(pages) + 2)
    for level, part in levels.items():
        counts = {}
        for host, bad in pages:
            n, total, _ = counts.get(part(host), (0, 0, 0))
            above = share if level == "suffix" else prior[levels["suffix" if level == "domain" else "domain"](host)][0]
            counts[part(host)] = n + 1, total + bad, above
        excess = sum(n * (bad / n - p) ** 2 - p * (1 - p) for n, bad, p in counts.values())
        scale = sum((n - 1) * p * (1 - p) for n, _, p in counts.values())
        strength = 10.0 if len(counts) < 3 else 1000.0 if excess <= 0 else min(max(scale / excess - 1, 1.0), 1000.0)
        prior = {m: ((bad + p * strength) / (n + strength), n + strength) for m, (n, bad, p) in counts.items()}
    found = {r.host: r for r in host_reputation(spark.createDataFrame(pages, "host string, bad int")).collect()}
    assert found.keys() == prior.keys()
    for host, (share, total) in prior.items():
        deviation = (share * (1 - share) / (total + 1)) ** 0.5
        assert found[host].share == pytest.approx(share)
        assert (found[host].lower, found[host].upper) == pytest.approx((max(share - margin * deviation, 0), min(share + margin * deviation, 1)))


def test_reputation_predicts_held_out_pages(spark):
    draw = random.Random(9)
    bad_hosts = {f"h{i}.example" for i in range(10)}
    pages = [(i, f"http://h{i % 40}.example/x", int(draw.random() < (0.9 if f"h{i % 40}.example" in bad_hosts else 0.1))) for i in range(2000)]
    df = spark.createDataFrame([(i, url, bad if i % 3 else None) for i, url, bad in pages], "page_id long, url string, bad int")
    verdicts = {r.page_id: r.verdict for r in judge_urls(df, {}).collect()}
    held_out = [(verdicts[i] == "block") == bool(bad) for i, _, bad in pages if i % 3 == 0]
    assert sum(held_out) / len(held_out) > 0.85


def test_hosts_of_toxic_pages_are_blocked(spark, tmp_path):
    # Hosts and labels are made up for the test: the pages of every fourth host are well written but toxic.
    pages = [(i, f"http://h{i % 20}.site{i % 20}.example/en/{i}") for i in range(800)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(800)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    verdicts = {r.page_id: r.verdict for r in page_verdicts(spark, str(tmp_path)).collect()}
    assert verdicts == {i: "allow" if i % 4 else "block" for i in range(800)}


def test_longest_url_rule_wins(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://a.example.com/en/1", "HTTP://WWW.Example.com/en/1?x", "http://b.com", "http://b.com/", "http://notexample.com/en/", None, "b.com/", "x://com/y#z"]
    expected = [("a.example.com", "/en/1", "example.com/en/"), ("www.example.com", "/en/1", "www.example.com/en/"), ("b.com", "", None),
                ("b.com", "/", "com/"), ("notexample.com", "/en/", "com/"), ("", "", None), ("", "", None), ("com", "/y", "com/")]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("bad", F.lit(None).cast("int"))
    found = sorted(map(tuple, judge_urls(df, rules).collect()))
    assert [f[1:4] for f in found] == expected
    assert [f[4] for f in found] == [rules.get(e[2], "allow") for e in expected]
    assert judge_urls(df.limit(0), rules).count() == 0


def test_nearest_neighbours_can_be_read_in_part(spark):
    """Counting the result, or leaving out the query's id, still compares the vectors."""
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=2)
    assert found.count() == 6
    assert sorted(r.id for r in found.select("id").collect()) == [1, 2, 9, 11, 19, 21]


def test_equal_fingerprints_only(spark):
    texts = ["one two three four", "one two three four", "one two three five", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, distance=0).collect()} == {0: 0, 1: 0, 2: 2, 3: 3}
