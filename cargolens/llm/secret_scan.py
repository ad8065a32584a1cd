"""Secrets in whole texts: known formats, and strings too random to be words.

Everything is an expression of Spark's own functions.  Besides the known formats, runs of
one character class are candidates: a window slides over each, counts of its characters
are updated by the one that enters and the one that leaves, and the run is a secret if
the window's Shannon entropy ever reaches the class's threshold.  Runs on the allow list
(numbers, plain words, identifiers of a public form) are never scored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.llm.expressions import let, located
from cargolens.llm.spans import SPANS

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
# Runs of these characters are as long as can be, so a minimum length can be part of the pattern.
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"

# Character class: its alphabet, the pattern of a run, and the entropy in bits that makes it a secret.
CLASSES = {
    "random_hex": ("0123456789ABCDEF", "[0-9A-F]{24,}", 3.0),
    "random_lower_hex": ("0123456789abcdef", "[0-9a-f]{24,}", 3.0),
    "random_text": (
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=",
        "[A-Za-z0-9+/_=-]{24,}", 4.0,
    ),
}
WINDOW = 24
# Digits and dashes, one plain word (or several with dashes between), UUIDs, paths of words.
# The repeated group gives nothing back (``*+``): with ``*`` a very long run overflows the stack.
ALLOWED = (r"^(?:[0-9=_+-]+|[A-Z]?[a-z]+(?:[/_-][A-Z]?[a-z]+)*+|[A-Z/_-]+"
           r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|(.)\1+)$")

KINDS = ["assign", "access", "hex", *CLASSES]


def reaches_entropy(run: Column, alphabet: str, threshold: float) -> Column:
    """Whether any ``WINDOW`` characters in a row have a Shannon entropy of ``threshold`` bits."""
    # Entropy is log2(window) less the summed weights of the counts divided by the window.
    enough = WINDOW * (math.log2(WINDOW) - threshold)

    def weight(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def slide(letters: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            counts = state["counts"]
            enters = F.get(letters, at)
            leaves = F.when(at >= WINDOW, F.get(letters, at - WINDOW)).otherwise(-1)
            more, less = F.get(counts, enters), F.get(counts, leaves)
            change = weight(more + 1) - weight(more) + F.coalesce(weight(less - 1) - weight(less), F.lit(0.0))
            weights = state["weights"] + F.when(enters == leaves, 0.0).otherwise(change)
            updated = F.transform(counts, lambda n, i: n + (i == enters).cast("int") - (i == leaves).cast("int"))
            moved = F.struct(updated.alias("counts"), weights.alias("weights"),
                             ((at >= WINDOW - 1) & (weights <= enough)).alias("reached"))
            return F.when(state["reached"], state).otherwise(moved)  # the first such window settles it

        first = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("weights"),
                         F.lit(False).alias("reached"))
        return F.aggregate(F.sequence(F.lit(0), F.size(letters) - 1), first, step, lambda s: s["reached"])

    return let(F.transform(F.split(run, ""), lambda letter: F.instr(F.lit(alphabet), letter) - 1), slide)


def secret_spans(text: Column) -> Column:
    """Secrets in a whole text, as an array of (kind, start, end).

    Known formats are ``assign`` (a named secret with a value of eight characters or
    more), ``access`` (cloud access keys) and ``hex`` (32 hexadecimal digits or more);
    ``random_hex``, ``random_lower_hex`` and ``random_text`` are found by their entropy,
    unless a known format already covers them.  Spans are ordered by start, then kind; starts and ends are in
    code points, the end exclusive.  A null text has none.
    """

    def placed(found: Column, kind: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    def known(text: Column) -> Column:
        assigned = F.filter(located(text, ASSIGN, 2), lambda s: F.length(s["found"]) >= 8)
        return F.concat(placed(assigned, "assign"), placed(located(text, ACCESS), "access"), placed(located(text, HEX), "hex"))

    def random(text: Column, base: Column, kind: str) -> Column:
        alphabet, pattern, threshold = CLASSES[kind]
        runs = F.filter(located(text, pattern), lambda s: ~s["found"].rlike(ALLOWED) & ~F.exists(
            base, lambda b: (b["start"] <= s["start"]) & (b["end"] >= s["end"])))
        return placed(F.filter(runs, lambda s: reaches_entropy(s["found"], alphabet, threshold)), kind)

    def all_spans(text: Column) -> Column:
        found = let(known(text), lambda base: F.concat(base, *(random(text, base, kind) for kind in CLASSES)))
        return F.transform(F.sort_array(found), lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(SPANS)

    return let(F.coalesce(text, F.lit("")), all_spans)


def mask_secrets(text: Column) -> Column:
    """A whole text with each secret (or run of overlapping ones) replaced by ``[secret]``; null stays null."""

    def cut(text: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            between = F.substring(text, state["done"] + 1, span["start"] - state["done"])
            out = F.when(span["start"] >= state["done"], F.concat(state["out"], between, F.lit("[secret]"))).otherwise(state["out"])
            return F.struct(F.greatest(state["done"], span["end"]).alias("done"), out.alias("out"))

        rest = lambda state: F.concat(state["out"], F.substring(text, state["done"] + 1, F.length(text)))
        return F.aggregate(secret_spans(text), F.struct(F.lit(0).alias("done"), F.lit("").alias("out")), step, rest)

    return let(text, cut)
