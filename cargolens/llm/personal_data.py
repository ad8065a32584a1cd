"""Personal data in whole texts: emails, network addresses, cards, phones and accounts.

One Aho-Corasick pass finds anchors (at-signs, URL schemes, plus signs, digits and words
that announce an identifier).  From each anchor a small parser grows the span to its
boundaries and validates it, so text without anchors is never looked at twice.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.llm.spans import SPANS

# Spans are listed by start, then in this order.
KINDS = ["email", "ip", "card", "phone", "login", "account"]
ACCOUNT_CUES = ["IBAN", "iban", "SSN", "ssn", "account", "Account", "passport", "Passport"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@:<>\"']+(?::[^\s/?#@<>\"']*)?@[A-Za-z0-9.-]+")
# What may stand between a cue and its identifier.
_ANNOUNCED = re.compile(r"(?: ?(?:number|no\.?|#))?[ :=]{1,3}")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}")
_SOCIAL = re.compile(r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![A-Za-z0-9])")
# National account numbers have up to 30 digits, as the part of an IBAN after its check digits.
_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9]){5,29}(?![A-Za-z0-9])")
# Six to nine letters and digits in one word, or with the letters set apart ("AB 1234567", "12 AB 34567").
_PASSPORT = re.compile(r"(?:(?=[A-Z]+[0-9]|[0-9]+[A-Z])[A-Z0-9]{6,9}|(?:[0-9]{2}[ -])?[A-Z]{1,3}[ -][0-9]{5,8})(?![A-Za-z0-9])")

# Characters in an IBAN, by the country code that it starts with.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


@lru_cache(maxsize=1)
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("number", 1))
    for word, parser in [("@", "email"), ("+", "phone"), ("://", "login"), *((cue, "account") for cue in ACCOUNT_CUES)]:
        automaton.add_word(word, (parser, len(word)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_end(text: str, at: int) -> int | None:
    """Where the IBAN that starts at ``at`` ends, or None if its check digits are wrong.

    It is as long as its country's are, whatever follows.  With a country code that isn't
    listed it is the longest run of whole words whose check digits are right.
    """
    run = _IBAN.match(text, at)
    if run is None:
        return None
    ends = [i + 1 for i in range(at, run.end()) if text[i] not in " -"]
    digits = [str(int(text[end - 1], 36)) for end in ends]
    if known := IBAN_LENGTHS.get(text[at : at + 2]):
        lengths = [known] if known <= len(ends) else []
    else:
        lengths = [n for n in range(len(ends), 14, -1) if not text[ends[n - 1] : ends[n - 1] + 1].isalnum()]
    return next((ends[n - 1] for n in lengths if int("".join(digits[4:n] + digits[:4])) % 97 == 1), None)


def account_end(text: str, at: int, cue: str) -> int | None:
    """Where the identifier that ``cue`` announces at ``at`` ends, or None if there is none.

    It is an IBAN, or groups of digits, at least six in all; a passport's number may have
    letters too.  What follows in the text doesn't belong to it.
    """
    if end := iban_end(text, at):
        return end
    own = {"ssn": _SOCIAL, "passport": _PASSPORT}.get(cue.lower())
    found = (own and own.match(text, at)) or _GROUPS.match(text, at)
    return found.end() if found else None


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points; those of one kind never overlap."""
    spans = []
    ended = dict.fromkeys(KINDS, 0)  # where the last match of each kind ended

    def close(kind: str, start: int, end: int, valid: bool) -> None:
        ended[kind] = end
        if valid:
            spans.append((start, KINDS.index(kind), end))

    for last, (parser, width) in anchors().iter(text):
        at = last - width + 1
        if parser == "number":
            if at >= ended["ip"]:
                if quad := _QUAD.match(text, at):
                    parts = [p.lstrip("0") for p in quad[0].split(".")]
                    close("ip", at, quad.end(), all(len(p) < 4 and int(p or 0) <= 255 for p in parts))
                else:
                    ended["ip"] = _DIGITS.match(text, at).end()
            if at >= ended["card"]:
                run = _CARD.match(text, at)
                digits = re.sub("[ -]", "", run[0]) if run else ""
                close("card", at, run.end() if run else at + 1, 12 <= len(digits) <= 19 and passes_luhn(digits))
        elif parser == "email":
            start = at
            while start > ended["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                close("email", start, domain.end(), True)
        elif parser == "phone":
            if at >= ended["phone"] and (run := _PHONE.match(text, at)):
                close("phone", at, run.end(), 9 <= sum(map(str.isdigit, run[0])) <= 15)
        elif parser == "login":
            if last + 1 >= ended["login"] and (login := _LOGIN.match(text, last + 1)):
                close("login", last + 1, login.end(), True)
        elif last + 1 >= ended["account"] and (announced := _ANNOUNCED.match(text, last + 1)):
            if end := account_end(text, announced.end(), text[at : last + 1]):
                close("account", announced.end(), end, True)
    return [(KINDS[kind], start, end) for start, kind, end in sorted(spans)]


def mask_text(text: str) -> str:
    """The text with each span (or run of overlapping spans) replaced by its kind in brackets."""
    out, done = [], 0
    for kind, start, end in find_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if done else text


def personal_spans(text: Column) -> Column:
    """Spans of personal data in each whole text, as an array of (kind, start, end).

    Starts and ends are in code points, the end exclusive.  A null text has no spans.
    """

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        found = (find_spans(t.as_py() or "") for t in texts)
        return pa.array([[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in found], kind)

    return find(text)


def mask_personal_data(text: Column) -> Column:
    """Each whole text with its personal data replaced by ``[kind]``; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else mask_text(t) for t in (t.as_py() for t in texts)], pa.string())

    return mask(text)
