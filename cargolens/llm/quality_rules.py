"""Quality rules for documents, compiled from a threshold table into one expression.

All measures of a text come from a single pass over its words with Spark's own
functions, and the rules become one boolean over them, so a scan can filter documents
without a shuffle or a second look at the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargolens.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8  # words in a window that counts as repeated

# Common function words of English, French, Spanish and German, in lower case.
STOP_WORDS = [
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the", "this",
    "to", "was", "with",
    "au", "avec", "ce", "dans", "de", "des", "du", "en", "est", "et", "il", "la", "le", "les", "par", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "con", "del", "el", "es", "las", "los", "no", "para", "por", "se", "su", "una", "y",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
]
# Language tags that name another language; "und" and an empty tag name none.
UNLISTED = "(?i)^(?!(?:en|fr|es|de|und)(?![a-z]))[a-z]"

# Name: measure, the measure it is divided by, and the least and most that pass.
RULES = {
    "letters per word": ("word_chars", "n_words", 2.0, 16.0),
    "symbols per word": ("n_symbols", "n_words", 0.0, 0.2),
    "stop words per word": ("n_stop_words", "n_words", 0.05, 1.0),
    "repeated lines per line": ("n_dup_lines", "n_lines", 0.0, 0.5),
}


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))

    def covered(found: Column) -> Column:
        """Windows in the order of their hashes: equal ones are neighbours."""
        placed = F.sort_array(F.transform(found, lambda hash_, i: F.struct(hash_.alias("hash"), i.alias("at"))))
        twice = let(placed, lambda p: F.filter(p, lambda w, i: F.coalesce(
            (w["hash"] == F.get(p, i + 1)["hash"]) | (w["hash"] == F.get(p, i - 1)["hash"]),
            w["hash"] == F.get(p, i + 1)["hash"], w["hash"] == F.get(p, i - 1)["hash"], F.lit(False))))
        places = F.sort_array(F.transform(twice, lambda w: w["at"]))
        state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, state, lambda s, at: F.struct(
            (s["n"] + at + WINDOW - F.greatest(at, s["end"])).alias("n"), (at + WINDOW).alias("end")), lambda s: s["n"])

    count = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, count).otherwise(0)


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs."""

    def counts(text: Column, words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        }
        return F.struct(*(column.cast("long").alias(name) for name, column in found.items()))

    words = lambda text: F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = lambda text: F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.coalesce(text, F.lit("")), lambda t: let(words(t), lambda w: let(lines(t), lambda n: counts(t, w, n))))


def passes(measured: Column, rules: dict[str, tuple] = RULES) -> Column:
    """Whether measures lie within every rule's bounds; an empty text passes ratios."""
    kept = F.lit(True)
    for measure, per, least, most in rules.values():
        share = F.coalesce(F.try_divide(measured[measure], measured[per]), F.lit(least))
        kept = kept & share.between(least, most)
    return kept


def lacks_stop_words(text: Column, language: Column | None) -> Column:
    """Whether ``STOP_WORDS`` can't hold a text's words: another language, or mostly letters of another script."""
    other_script = F.regexp_count(text, F.lit(r"\p{L}")) > 2 * F.regexp_count(text, F.lit(r"\p{IsLatin}"))
    return other_script if language is None else F.coalesce(language.rlike(UNLISTED), F.lit(False)) | other_script


def judge_quality(text: Column, rules: dict[str, tuple] = RULES, min_words: int = 20, max_repeated: int = 30,
                  language: Column | None = None) -> Column:
    """Measures of a whole text and its verdict.

    Returns a struct: the measures, ``base_failed`` (fewer than ``min_words`` words, or
    more than ``max_repeated`` percent of them in repeated windows) and ``kept``, which
    also asks every rule in the table.  A null text has no words and fails.

    Rules on stop words are only asked of languages that ``STOP_WORDS`` covers.
    ``language`` holds each text's language tag (``en``, ``pt-BR``); without one, a text
    counts as covered if at least half of its letters are Latin.
    """
    on_stop_words = {name: rule for name, rule in rules.items() if rule[0] == "n_stop_words"}
    others = {name: rule for name, rule in rules.items() if name not in on_stop_words}

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < min_words) | (100 * m["n_repeat_words"] > max_repeated * m["n_words"])
        names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words"]
        kept = ~failed & passes(m, others)
        if on_stop_words:
            kept = kept & (passes(m, on_stop_words) | lacks_stop_words(text, language))
        return F.struct(*(m[n].alias(n) for n in names), failed.alias("base_failed"), kept.alias("kept"))

    return let(measures(text), verdict)
