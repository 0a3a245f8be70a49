"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every rule bounds a ratio or count of a document. All measures of a document
come from one pass over its text with built-in expressions, and the whole
table becomes a single boolean and a list of the rules that failed; there is
no shuffle, no user function and no state between rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.llm.text import SPACE, let, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from have in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au aux dans de des du elle en est et il la le les ne pas pour que qui sur un une "
    "con del el en es la las lo los no para por que se un una y"
)


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; None leaves a side open."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: The default table. Ratios are per word, per character of a word or per line.
RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repeated_phrases", "repeat_word_ratio", high=0.5),
    Rule("odd_word_length", "mean_word_length", low=2, high=15),
    Rule("symbols", "symbol_ratio", high=0.1),
    Rule("no_running_text", "stop_word_ratio", low=0.02),
    Rule("repeated_lines", "dup_line_ratio", high=0.5),
)


def _repeated_words(ws: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the array.

    Windows are sorted by hash, so equal ones are neighbours: n log n for any
    length of text.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(ws) - 3),
        lambda i: F.struct(F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)).alias("h"), i.alias("i")),
    )

    def covered(ordered: Column) -> Column:
        twice = F.filter(
            ordered,
            lambda t, k: F.coalesce(t["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
            | F.coalesce(t["h"] == F.get(ordered, k + 1)["h"], F.lit(False)),
        )
        return F.size(
            F.array_distinct(F.flatten(F.transform(twice, lambda t: F.array(t["i"], t["i"] + 1, t["i"] + 2))))
        )

    return F.when(F.size(ws) > 3, let(F.sort_array(windows), covered)).otherwise(0)


def measures(text: Column) -> Column:
    """A struct of every measure the rules can name, for a text (null counts as empty).

    ``word_chars`` counts code points inside words, ``n_symbols`` the characters
    ``# * $ % & | < >``, ``n_dup_lines`` the lines holding a word that equal an
    earlier line, ``n_repeat_words`` the words inside three-word windows that
    occur twice or more. Ratios of an empty document are 0.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    stop = sorted(set(STOP_WORDS.split()))

    def of_words(ws: Column) -> Column:
        return F.struct(
            F.size(ws).cast("long").alias("n_words"),
            _repeated_words(ws).cast("long").alias("n_repeat_words"),
            F.size(F.filter(ws, lambda w: F.lower(w).isin(stop))).cast("long").alias("n_stop_words"),
        )

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def all_measures(m: Column) -> Column:
        w, ls = m["w"], m["lines"]
        n_lines = F.size(ls)
        dup = (n_lines - F.size(F.array_distinct(ls))).cast("long")
        return F.struct(
            w["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            dup.alias("n_dup_lines"),
            w["n_repeat_words"].alias("n_repeat_words"),
            ratio(w["n_repeat_words"], w["n_words"]).alias("repeat_word_ratio"),
            ratio(m["word_chars"], w["n_words"]).alias("mean_word_length"),
            ratio(m["n_symbols"], w["n_words"]).alias("symbol_ratio"),
            ratio(w["n_stop_words"], w["n_words"]).alias("stop_word_ratio"),
            ratio(dup, n_lines).alias("dup_line_ratio"),
        )

    return let(
        F.struct(
            let(words(text), of_words).alias("w"),
            lines.alias("lines"),
            F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        ),
        all_measures,
    )


def failed_rules(m: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that the measures ``m`` break, in table order."""
    checks = []
    for rule in rules:
        value = m[rule.measure]
        broken = F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def score_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """One row per input row: ``row`` (the input row as a struct, so its column
    names never clash), ``measures``, ``failed`` (names of broken rules) and
    ``kept``.

    A null or empty text has no words and breaks the word minimum. Repeated rows
    are judged alike; an empty table gives an empty result.
    """
    # The measures pass through a one-row generator: a filter on the verdict
    # would otherwise be pushed below it and compute every measure twice.
    measured = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(F.struct(measures(F.col(text_col)).alias("measures"))))
    )
    judged = measured.withColumn("failed", failed_rules(F.col("measures"), rules))
    return judged.withColumn("kept", F.size("failed") == 0)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns unchanged."""
    return score_quality(docs, rules, text_col).where("kept").select("row.*")
