"""Operators on single texts against plain re-implementations, over texts made up for the test."""

import json
import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargolens.llm.packing import best_fill, pack_documents
from cargolens.llm.personal_data import mask_personal_data, passes_luhn, personal_spans
from cargolens.llm.quality_rules import judge_quality
from cargolens.llm.secret_scan import mask_secrets, secret_spans
from cargolens.llm.token_counts import count_tokens
from cargolens.llm.word_bpe import LEAF_SYMBOLS, WordBpe, encode_and_decode

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
VOCABULARY = TOKENIZERS / "word_bpe_49k.json"


def made_up(parts, n, longest, seed=1):
    """Texts drawn from parts, with a null and an empty one."""
    draw = random.Random(seed)
    return [None, "", *("".join(draw.choice(parts) for _ in range(draw.randint(0, longest))) for _ in range(n))]


def over(spark, texts, column):
    """The column's value for each text; an extra column has a name that operators use inside."""
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    rows = df.repartition(3).select("doc_id", column(F.col("text")).alias("out")).collect()
    return [r.out for r in sorted(rows, key=lambda r: r.doc_id)]


def test_encoding_matches_the_tokenizer_and_decodes(spark):
    parts = ["a", "the", "é", "ß", "Σ", " ", "\n", "\x1c", "\x85", "'s", "'LL", "12", "!!", "<|endoftext|>", "<|x", "漢", "e\u0301", "🙂", "\x00"]
    letters = ["".join(random.Random(n).choices("etaoinshr", k=n)) for n in (LEAF_SYMBOLS, LEAF_SYMBOLS + 1, 500, 4000)]
    texts = made_up(parts, 400, 40) + letters + ["a" * 3001, "ab" * 900, "!" * 500]
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    found = over(spark, texts, lambda t: encode_and_decode(t, VOCABULARY.read_text(encoding="utf-8")))
    for text, out in zip(texts, found):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert out.token_ids == ids
        assert out.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_counts_match_the_model(spark):
    parts = ["a", "the", "é", " ", "   ", "\n", "\t", "▁", "12", "<s>", "<unk>", "<0x41>", "漢", "🙂", "\x00", "\xa0"]
    texts = made_up(parts, 400, 40) + ["a" * 3000, " " * 50]
    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    expected = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_proto=model).encode([t or "" for t in texts])]
    assert over(spark, texts, lambda t: count_tokens(t, model)) == expected


def test_personal_data_matches_plain_patterns(spark):
    # The numbers and addresses are made up for the test.
    parts = [*"0123456789..--  @@+()ab", "4381893557741609", "10.0.0.1", "a.b@c.de", "+1 (743) 555-3824"]
    texts = made_up(parts, 3000, 50)
    digits = lambda found: re.sub("[^0-9]", "", found)
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    for text, out in zip(texts, over(spark, texts, personal_spans)):
        expected = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, valid)) in enumerate(patterns.items())
                    for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert [tuple(s) for s in out if s.kind in patterns] == [(k, s, e) for s, _, k, e in sorted(expected)]


def test_masking_hides_accounts_and_leaves_the_rest(spark):
    # The account and login are made up for the test.
    texts = ["pay IBAN: GB82 WEST 1234 5698 7654 32 now", "at ftp://joe:pw@host.example.com/x", "see section 12.5 of 2024", None]
    assert over(spark, texts, mask_personal_data) == ["pay IBAN: [account] now", "at ftp://[login]/x", texts[2], None]


def test_accounts_end_where_their_format_ends(spark):
    # The identifiers are made up for the test.
    cases = {
        "IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX": "IBAN: [account] BIC COBADEFFXXX",
        "IBAN NO93 8601 1117 947 EUR 100": "IBAN [account] EUR 100",
        "IBAN: DE88 3704 0044 0532 0130 00 BIC COBADEFFXXX": None,
        "SSN 123-45-6789 DOB": "SSN [account] DOB",
        "SSN 123-45-6789 12 May": "SSN [account] 12 May",
        "account 12345678 EUR": "account [account] EUR",
        "account 2100 0418 45 0200051332 EUR": "account [account] EUR",
        "account 12345 EUR": None,
    }
    assert over(spark, list(cases), mask_personal_data) == [masked or text for text, masked in cases.items()]


def test_passport_numbers_may_have_letters(spark):
    # The numbers are made up for the test.
    numbers = ["C01234567", "AB1234567", "12AB34567", "C01X00T47", "P1234567A", "AB 1234567", "12 AB 34567", "123456789"]
    texts = [f"{cue} {number}{rest}" for number in numbers for cue, rest in (("passport", ""), ("Passport number:", " EXP 2030"))]
    assert over(spark, texts, mask_personal_data) == ["passport [account]", "Passport number: [account] EXP 2030"] * len(numbers)
    others = ["account C01234567", "passport OFFICE", "passport OFFICE 12", "passport ABC1234567890", "passport C0123456x"]
    assert over(spark, others, mask_personal_data) == others


def test_secrets_match_plain_patterns(spark):
    # The secrets are made up for the test.
    parts = ["token", "API_key", "secret", "=", ": ", '"', "'", " ", "a", "é", "abcdefgh", "AKIA", "AB12CD34EF56", "0123456789abcdef", "\n"]
    texts = made_up(parts, 1500, 25)
    assign = re.compile(r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
    for text, out in zip(texts, over(spark, texts, secret_spans)):
        text = text or ""
        expected = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 8]
        expected += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [tuple(s) for s in out if s.kind in ("assign", "access", "hex")] == [(k, s, e) for s, _, k, e in sorted(expected)]


def test_random_strings_are_secrets_and_allowed_ones_are_not(spark):
    # The first two strings are made up for the test.
    texts = ["key q8Zr2LmX0pVt7KcYb5NwJd3Hs9 end", "padpadpadpadpadpad_q8Zr2LmX0pVt7KcYb5NwJd3Hs9padpadpadpadpadpad",
             "id 123e4567-e89b-12d3-a456-426614174000", "a-very-long-name-of-plain-words-only", "2024-01-01-2024-01-01-2024", "=" * 80]
    found = over(spark, texts, secret_spans)
    assert [[tuple(s) for s in out] for out in found] == [[("random_text", 4, 30)], [("random_text", 0, len(texts[1]))], [], [], [], []]


def test_short_hex_keys_are_secrets_in_either_case(spark):
    # The keys are made up for the test.
    keys = ["9f86d081884c7d659a2feaa0", "9f86d081884c7d659a2feaa0c55ad01"]
    found = over(spark, [f"key {k} end" for key in keys for k in (key, key.upper())] + ["key 000000000000000000000abc"], secret_spans)
    spans = [[(kind, 4, 4 + len(key))] for key in keys for kind in ("random_lower_hex", "random_hex")]
    assert [[tuple(s) for s in out] for out in found] == [*spans, []]


def test_very_long_runs_are_scanned_whole(spark):
    # Made up for the test: plain words and random letters, each without a space.
    texts = ["ab-Cd_" * 20_000 + "a", "aGVsbG8gd29ybGQ4SKx91/" * 5_000]
    found = over(spark, texts, secret_spans)
    assert [[tuple(s) for s in out] for out in found] == [[], [("random_text", 0, len(texts[1]))]]


def test_quality_measures_match_plain_counts(spark):
    parts = ["a b c d e f g h", " the", " of", " x", "\n", "\t", "é#$", " zz\n", " end of line\n", "\x0b", "\x85"]
    texts = made_up(parts, 500, 30)
    for text, out in zip(texts, over(spark, texts, judge_quality)):
        word = re.compile(r"[^\x20\x09-\x0D]+")
        words = word.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        assert (out.n_words, out.word_chars, out.n_symbols) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")))
        assert (out.n_dup_lines, out.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert out.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (out.base_failed and out.kept)


def test_clean_texts_in_capitals_and_other_languages_are_kept(spark):
    english = "The ship left the harbour at dawn and reached the island before the storm that sailors had feared for days came in"
    russian = "Корабль вышел из гавани на рассвете и дошёл до острова раньше бури которой моряки боялись уже много дней подряд и ночей"
    polish = "Statek wyszedł rano z portu i dotarł do wyspy przed burzą której marynarze bali się już od wielu długich dni oraz nocy"
    listing = "ship harbour dawn island storm sailor day rope mast sail deck anchor crew cargo port wave wind tide chart compass lamp"
    cases = [(english, "en", True), (english.upper(), "en", True), (russian, "ru", True), (russian, None, True), (polish, "pl", True),
             (polish, "PL-pl", True), (listing, "en", False), (listing, "en-GB", False), (listing, None, False), (listing, "", False),
             ("12 " * 5 + " ".join(map(str, range(100, 130))), None, False)]
    df = spark.createDataFrame([(i, *case) for i, case in enumerate(cases)], "doc_id long, text string, lang string, expected boolean")
    kept = judge_quality(F.col("text"), language=F.col("lang"))["kept"]
    assert [r.doc_id for r in df.where(kept != F.col("expected")).collect()] == []
    assert [r.kept for r in df.where("doc_id in (1, 3, 8)").orderBy("doc_id").select(
        judge_quality(F.col("text"))["kept"].alias("kept")).collect()] == [True, True, False]


def test_quality_rules_agree_with_labels(spark, data_dir):
    """Documents labelled good stay unless they are short or repeat themselves; bad ones go."""
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    judged = docs.join(labels, "doc_id").select("quality", judge_quality(F.col("text")).alias("q")).select("quality", "q.*")
    good = judged.where("quality = 1 and not base_failed").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    bad = judged.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert good > 0.99 and bad < 0.05


@pytest.mark.parametrize("capacity", [64, 4096])
def test_packing_places_every_token_once(spark, capacity):
    texts = made_up(["a", "b ", "the ", "zq"], 300, 400) + ["word " * 9000] + ["same text"] * 200
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int").repartition(4)
    rows = pack_documents(df, VOCABULARY.read_text(encoding="utf-8"), capacity).collect()
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.token_ids), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert b"".join(p[1] for p in sorted(pieces[i])) == ids.tobytes()
        assert {p[2] for p in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] == capacity or (ends[-1] < capacity and not ends[-1] & (ends[-1] - 1))


def test_best_fill_comes_closest_to_capacity():
    """Against trying every choice of pieces."""
    draw = random.Random(8)
    for _ in range(400):
        capacity = draw.randint(1, 60)
        pieces = {length: [None] * draw.randint(1, 3) for length in sorted({draw.randint(1, 70) for _ in range(draw.randint(0, 6))})}
        fills = {0}
        for length, held in pieces.items():
            fills |= {f + length * k for f in fills for k in range(len(held) + 1)}
        taken = best_fill(list(pieces), pieces, capacity)
        assert all(0 < n <= len(pieces[length]) for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(f for f in fills if f <= capacity)


def test_unsuitable_tokenizer_files_are_refused():
    with pytest.raises(ValueError, match="normalizer"):
        WordBpe((TOKENIZERS / "byte_bpe_50k.json").read_text(encoding="utf-8"))
    other = json.loads(VOCABULARY.read_text(encoding="utf-8"))
    other["model"]["end_of_word_suffix"] = None
    with pytest.raises(ValueError, match="word ends"):
        WordBpe(json.dumps(other))


def test_masked_secrets_leave_the_rest(spark):
    # The secrets are made up for the test.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'é🙂 token = "{key}", next', f"{key} and {key}", "plain words", "", None]
    assert over(spark, texts, mask_secrets) == ['é🙂 [secret]", next', "[secret] and [secret]", "plain words", "", None]


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(empty, VOCABULARY.read_text(encoding="utf-8")).count() == 0
    assert empty.select(personal_spans(F.col("text")), secret_spans(F.col("text")), judge_quality(F.col("text"))).count() == 0
