"""What each corpus job returns over whole tables, column by column, against plain Python and the tokenizer libraries."""

import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from cargolens.llm import queries

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "odd")


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.fixture(scope="module")
def texts(folder):
    return {d["doc_id"]: d["text"] or "" for d in table(folder, "documents")}


def sha256(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def by_id(rows, *columns, key="doc_id"):
    found = {r[key]: tuple(r[c] for c in columns) for r in rows}
    assert len(found) == len(rows)
    return found


def digest(text, kinds):
    """Counts by kind and the digest of all matches; ``kinds`` maps a kind to its pattern and a test of a match."""
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, valid)) in enumerate(kinds.items())
             for m in pattern.finditer(text) if valid(m)]
    counts = Counter(i for _, i, _ in spans)
    return *(counts[i] for i in range(len(kinds))), sha256(",".join(s for *_, s in sorted(spans)))


def test_quality_measures(spark, folder, texts):
    found = by_id(queries.document_quality(spark, folder).collect(), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)})
        assert found[doc] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                              len(words) < 20 or 100 * repeated > 30 * len(words))
    assert len(found) == len(texts)


def test_nearest_embeddings(spark, folder):
    rows = {r["vec_id"]: np.array(r["embedding"], float) for r in table(folder, "embeddings") if r["embedding"] and None not in r["embedding"]}
    rows = {i: v for i, v in rows.items() if np.isfinite(v).all() and v.any()}
    expected = {}
    for query in (i for i in rows if i % 100 == 0):
        near = sorted((float(np.sqrt(((v - rows[query]) ** 2).sum())), i) for i, v in rows.items() if i != query)[:10]
        expected |= {(query, rank): (i, pytest.approx(distance, rel=1e-12)) for rank, (distance, i) in enumerate(near, 1)}
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.nearest_embeddings(spark, folder).collect()}
    assert found == expected


def test_secret_digests(spark, folder, texts):
    found = by_id(queries.document_secrets(spark, folder).collect(), "n_assign", "n_access", "n_hex", "base_sha256")
    assign = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII)
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 8), "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16),
             "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)}
    assert found == {doc: digest(text, kinds) for doc, text in texts.items()}


def test_personal_data_digests(spark, folder, texts):
    def luhn(number):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), lambda m: True),
        "ip": (re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"), lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (re.compile(r"[0-9]([\x20-]?[0-9])+"), lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = by_id(queries.document_personal_data(spark, folder).collect(), "n_email", "n_ip", "n_card", "n_phone", "base_sha256")
    assert found == {doc: digest(text, kinds) for doc, text in texts.items()}


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_file(str(TOKENIZERS / "word_bpe_49k.json"))
    ids = {doc: tokenizer.encode(text, add_special_tokens=False).ids for doc, text in texts.items()}
    found = by_id(queries.document_tokens(spark, folder).collect(), "n_tokens", "ids_sha256", "decoded_sha256")
    assert found == {doc: (len(i), sha256(" ".join(map(str, i))), sha256(tokenizer.decode(i, skip_special_tokens=False))) for doc, i in ids.items()}

    pieces, filled = {}, Counter()
    for r in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        filled[r.sequence_id] += r.length
    assert pieces.keys() == ids.keys() and max(filled.values()) <= 4096
    for doc, parts in pieces.items():
        whole, at = np.array([*ids[doc], 2], "<u4"), 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(whole), zlib.crc32(whole[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(whole)


def test_token_counts(spark, folder, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=str(TOKENIZERS / "piece_bpe_32k.model"))
    found = by_id(queries.document_token_counts(spark, folder).collect(), "n_bytes", "n_tokens", "over_limit")
    counts = {doc: len(model.encode(text)) for doc, text in texts.items()}
    assert found == {doc: (len(text.encode()), counts[doc], counts[doc] > 4096) for doc, text in texts.items()}


def test_archived_pages(spark, folder):
    pages = {p["page_id"]: (p["html"] or "").encode() for p in table(folder, "pages")}
    first = {}
    for page in sorted(pages, reverse=True):
        first[pages[page]] = page
    revisits = {page for page, html in pages.items() if len(html) >= 100 and first[html] != page}
    expected = {page: (len(html), sha256(html), *(("revisit", first[html]) if page in revisits else ("response", None))) for page, html in pages.items()}
    found = queries.page_archive(spark, folder).collect()
    assert by_id(found, "payload_bytes", "payload_digest", "record_type", "refers_to", key="page_id") == expected


def test_document_groups(spark, folder, texts):
    prints = {}
    for doc, text in texts.items():
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(len(words) - 2, min(len(words), 1)))]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    docs, values = sorted(prints), np.array([prints[d] for d in sorted(prints)], np.uint64)
    least = np.array(docs)
    near = np.bitwise_count(values[:, None] ^ values) <= 3
    while not np.array_equal(least, lower := np.where(near, least, least.max()).min(1)):
        least = lower
    found = by_id(queries.document_groups(spark, folder).collect(), "fingerprint", "component_id")
    assert found == {doc: (f"{prints[doc]:016x}", root) for doc, root in zip(docs, least.tolist())}
