"""Mixing sources of very different size towards target weights.

Every source is a queue of its documents in shuffled order.  A document's virtual finish
time is the number of words that its source has handed out by its end, divided by the
source's target, so a source with twice the target moves twice as fast and all of them
reach their targets at time one.  Sorted by that time, every stretch of the mix holds the
sources in their target proportions, and the total budget cuts it off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.text_measures import word_count
from cargolens.operators.joins import null_safe_condition
from cargolens.operators.ordering import number_rows, prefix_sums
from cargolens.sinks.files import stored

# Times that a source may be gone through.
PASSES = 2


def source_targets(sized: DataFrame, weights: list[float], share: float, passes: int = PASSES) -> DataFrame:
    """Words each source should give: ``share`` of all words, dealt by weight.

    Sources take the ``weights`` in turn, by code point and with null last.  No target
    exceeds ``passes`` times its source's words; what is above goes to the other sources
    by weight, until none is above.  Returns ``(source, source_size, target)``.

    With the sources sorted by the level (words per unit of weight) at which each is
    exhausted, sharing what the first ``k`` leave gives one level for each ``k``.  These
    rise up to the level at which the budget is spent and fall after it.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = number_rows(sources, [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    most = (F.col("source_size") * F.lit(passes)).alias("most")
    capped = numbered.select("source", "source_size", weight.alias("weight"), most)
    placed = stored(prefix_sums(capped, [], [F.col("most") / F.col("weight"), F.col("source")],
                                {"most": "most_before", "weight": "weight_before"}), "source-targets")
    budget, weighed = placed.agg(F.sum("source_size") * F.lit(share), F.sum("weight")).first()
    if budget is None:
        return placed.select("source", "source_size", F.lit(0.0).alias("target"))
    level = placed.agg(F.max((F.lit(budget) - F.col("most_before")) / (F.lit(weighed) - F.col("weight_before")))).first()[0]
    return placed.select("source", "source_size", F.least("most", F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float], share: float, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", passes: int = PASSES) -> DataFrame:
    """How many words of every document a mix of ``share`` times all words takes.

    Returns one row per row of ``docs``: the id, its ``size`` in words, ``source_size`` and
    ``target`` of its source (see ``source_targets``) and ``taken``, the words that the mix
    takes, repeats counted.  Whole documents are taken, up to ``passes`` times each; only the
    one with which a source reaches its target is cut there, so what a source gives differs
    from its target by a few words at most, however long its documents are.

    The order in a source comes from a hash of the id, so reruns agree.  Null is a source
    like any other.  Repeated and null ids are documents of their own; those without words
    are never taken.  Columns besides the three named are ignored.
    """
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                               F.monotonically_increasing_id().alias("row")), "document-sizes")
    targets = stored(source_targets(sized, weights, share, passes), "source-targets")
    queues = prefix_sums(sized, ["source"], [F.xxhash64("id"), F.col("id"), F.col("size")], {"size": "ahead"})
    queued = queues.join(targets, null_safe_condition(queues, targets, ["source"])).drop(targets["source"])
    queued = stored(queued, "source-queues")

    start = F.explode(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), lambda n: n * F.col("source_size") + F.col("ahead")))
    turns = queued.where("size > 0").select("row", "source", "target", "size", start.alias("start"))
    end = F.col("start") + F.col("size")
    cut = F.greatest("start", F.least(end, F.floor("target")))
    parts = F.array(F.struct(cut.alias("end"), (cut - F.col("start")).alias("words")), F.struct(end.alias("end"), (end - cut).alias("words")))
    turns = turns.select("row", "source", "target", F.explode(parts).alias("part")).where("part.words > 0")
    turns = turns.select("row", "source", F.try_divide("part.end", "target").alias("finish"), "part.words")
    mixed = prefix_sums(turns, [], [F.col("finish").asc_nulls_last(), F.col("source"), F.col("row")], {"words": "before"})
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    taken = mixed.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.least("words", F.lit(int(budget)) - F.col("before")))).alias("taken"))
    return queued.join(taken, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
