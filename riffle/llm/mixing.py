"""Mix sources to target weights by repeating and sampling whole documents.

A source whose target is ``r`` times its size keeps ``floor(r)`` certain copies
of every document. The rest of the target is drawn by Pareto order sampling:
each document gets random odds u / (1 - u), divided by the odds of its
inclusion probability; the lowest-ranked documents are taken until their words
fill the rest. So the sample's size is fixed, up to one document, while
inclusion probabilities differ. Their odds are those of the fraction of ``r``
times the square root of the document's words: long documents are drawn more
readily, so fewer documents are repeated for the same number of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.ranking import stretch_of, stretches, uniform
from riffle.llm.store import stored
from riffle.llm.text import WORD, word_count


#: A document of so many words has the inclusion odds of its source's fraction.
_EVEN_WORDS = 256.0


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_copies: float = 2.0
) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all sizes. No target exceeds ``most_copies`` times its
    source's size; what is cut off goes to the others by weight. Sources are few
    next to documents, and only their totals are sorted together.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights)).cast("int"))
    weighed = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_copies)
    # Sorted by the level at which a source is full, the sources up to some
    # point are full and the others share the rest evenly by weight.
    by_level = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = F.sum("source_size").over(Window.partitionBy()) * share - F.coalesce(
        F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = rest / F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level).withColumn(
        "open", F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    )
    shared = F.max("open").over(Window.partitionBy())  # the first source that is not full
    return levels.select(
        "source",
        "source_size",
        F.least(F.col("most"), F.coalesce(shared * F.col("weight"), F.col("most"))).alias("target"),
    )


def _odds(p: Column) -> Column:
    return p / (1 - p)


def copies_per_source(rows: DataFrame, targets: DataFrame, n_rows: int) -> DataFrame:
    """``(source, source_size, target, whole, draw, last_rank)`` for ``rows`` of ``(source, size, u)``.

    A document is copied ``whole`` times, and once more if its Pareto rank,
    ``pareto_rank(u, draw)``, is at most ``last_rank``. The cut is found from
    the sizes summed over stretches of the order; only the stretch it falls in
    is sorted, so no source is gathered in one task.
    """
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        targets.withColumn("whole", F.floor(ratio).cast("int"))
        .withColumn("draw", ratio - F.col("whole"))
        .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    # u holds the document's share of the inclusion odds, so within a source it has the order of the ranks.
    cut = rows.withColumn("stretch", stretch_of(F.col("u"), stretches(n_rows)))
    sums = cut.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("stretch"))
    reached = (
        sums.withColumn("upto", upto)
        .alias("s")
        .join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
        .where("draw > 0 and upto - words < wanted and upto >= wanted")
        .select(
            F.col("p.source").alias("at_source"),
            F.col("stretch").alias("at_stretch"),
            (F.col("wanted") - F.col("upto") + F.col("words")).alias("left"),
            "draw",
        )
    )
    near = cut.join(reached, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("stretch") == F.col("at_stretch")))
    rank = pareto_rank(F.col("u"), F.col("draw"))
    in_order = near.withColumn(
        "upto", F.sum("size").over(Window.partitionBy("source").orderBy(rank, "size").rowsBetween(Window.unboundedPreceding, 0))
    )
    # A document that would cross the target is taken if at least half of it fits.
    taken = F.when(F.col("upto") - F.col("size") / 2 <= F.col("left"), rank)
    before = pareto_rank(F.col("at_stretch") / F.lit(stretches(n_rows)), F.col("draw"))
    last = in_order.groupBy("source").agg(F.coalesce(F.max(taken), F.max(before)).alias("last_rank"))
    return (
        plan.alias("p")
        .join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
        .select("p.source", "source_size", "target", "whole", "draw", "last_rank")
    )


def pareto_rank(u: Column, inclusion: Column) -> Column:
    """Random odds over inclusion odds; null when nothing is drawn."""
    return F.when(inclusion > 0, _odds(u) / _odds(inclusion))


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows``, which have ``source`` and ``u``, with ``copies``, ``source_size`` and ``target``.

    A document is never copied more often than its source's ratio rounded up.
    """
    p = plan.withColumnRenamed("source", "plan_source")
    drawn = F.coalesce(pareto_rank(F.col("u"), F.col("draw")) <= F.col("last_rank"), F.lit(False))
    return (
        rows.join(p, F.col("source").eqNullSafe(F.col("plan_source")))
        .withColumn("copies", F.col("whole") + drawn.cast("int"))
        .drop("plan_source", "whole", "draw", "last_rank")
    )


def draw(seed: int, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The row's random number in [0, 1), lower for long texts: its odds are divided by the text's inclusion odds.

    It depends on the seed, the id and the text alone.
    """
    u = uniform(seed, F.col(id_col), F.col(text_col))
    odds = F.sqrt(F.greatest(word_count(F.col(text_col)), F.lit(1)) / F.lit(_EVEN_WORDS))
    return u / (u + (1 - u) * odds)


def mix(docs: DataFrame, seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as a mixture: each row as often as it is taken, its columns unchanged.

    Rows without words are not taken. The order of draws depends on the seed, ids
    and texts alone, so reruns agree; rows equal in both are taken alike. A null
    source counts as one source.
    """
    keyed = [F.col(source_col).alias("source"), draw(seed, id_col, text_col).alias("u")]
    rows = stored(docs.select(*keyed, word_count(F.col(text_col)).alias("size")), "mixture")
    plan = copies_per_source(rows, source_targets(rows), rows.count())
    with_words = F.coalesce(F.col(text_col), F.lit("")).rlike(WORD)
    drawn = with_copies(docs.where(with_words).select(F.struct("*").alias("row"), *keyed), plan)
    return drawn.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
