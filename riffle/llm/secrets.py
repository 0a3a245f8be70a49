"""Find secrets in texts: known forms by pattern, unknown ones by how random they look.

Three patterns give the base spans: assignments such as ``api_key = ...``,
access key ids and long hexadecimal strings. Any other long string with letters,
with or without digits, is a candidate. Its encoding is inferred from its characters, and
three tests ask whether it could be random in that encoding: chi-squared
uniformity over the alphabet, the number of runs above and below the alphabet's
middle, and serial correlation of neighbours. Alphabets are ordered from common
to rare letters, so ordinary writing gathers at one end and fails.

Random strings are the tests' null hypothesis. Candidates that the
Benjamini-Hochberg procedure rejects are ordinary writing and are cleared; it
runs by encoding, length band and presence of digits over the whole collection,
since short strings give weaker evidence and most strings of letters are words, and bounds the share of random strings among those cleared.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.store import stored
from riffle.llm.text import let, running

#: Kinds of span in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")

# A match together with the text since the match before it (group 1). \G ties
# each search to the last match's end, so texts are read once.
_GAP = r"(?s)\G(.*?)"
_ASSIGN = (
    r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)"
    r"([A-Za-z0-9+/_.=-]+)"
)
_ACCESS = r"(AKIA[A-Z0-9]{14,})"
_HEX = r"([0-9a-f]{16,})"
_CANDIDATE = r"([A-Za-z0-9+/_-]{16,})"
_SHORTEST_ASSIGNED = 12

_COMMON_FIRST = "etaoinsrhldcumfpgwybvkxjqz"
_DIGITS = "0123456789"
#: Encodings from narrow to wide: name, characters, alphabet from common to rare.
ENCODINGS = (
    ("hex", "0-9a-f", "eadcfb" + _DIGITS),
    ("hex_upper", "0-9A-F", "EADCFB" + _DIGITS),
    ("base32", "A-Z2-7", _COMMON_FIRST.upper() + "234567"),
    ("base36", "a-z0-9", _COMMON_FIRST + _DIGITS),
    ("base62", "A-Za-z0-9", _COMMON_FIRST + _COMMON_FIRST.upper() + _DIGITS),
    ("base64", r"A-Za-z0-9+/_-", _COMMON_FIRST + _COMMON_FIRST.upper() + _DIGITS + "+/_-"),
)
_BINS = 3
_STEPS_PER_DECADE = 10


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, value)`` of each leftmost match; offsets in code points, end exclusive.

    ``value`` is the pattern's own group. Texts without a match skip the search for offsets.
    """

    def located(parts: Column) -> Column:
        ends = running(F.transform(parts["whole"], F.length), F.lit(0), lambda total, n: total + n)
        return let(
            F.struct(ends.alias("ends"), parts.alias("parts")),
            lambda x: F.transform(
                x["ends"],
                lambda end, i: F.struct(
                    (
                        end - F.length(F.get(x["parts"]["whole"], i)) + F.length(F.get(x["parts"]["gap"], i))
                    ).alias("start"),
                    end.alias("end"),
                    F.get(x["parts"]["value"], i).alias("value"),
                ),
            ),
        )

    parts = F.struct(
        *[
            F.regexp_extract_all(text, F.lit(_GAP + pattern), F.lit(group)).alias(name)
            for group, name in enumerate(("whole", "gap", "value"))
        ]
    )
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), let(parts, located)).otherwise(none)


def _as_spans(found: Column, kind: str) -> Column:
    number = KINDS.index(kind)
    return F.transform(found, lambda m: F.struct(m["start"], F.lit(number).alias("kind"), m["end"]))


def _between(low: Column, high: Column) -> Callable[[Column], Column]:
    return lambda i: (i >= low) & (i < high)


def _random_p_value(value: Column, alphabet: Column) -> Column:
    """Probability that a random string of the alphabet looks at least this uneven.

    The chi-squared statistic over three bins has two degrees of freedom, and the
    squares of the runs and correlation scores add one each; with four degrees the
    tail has a closed form.
    """

    def tested(x: Column) -> Column:
        v, size = x["v"], x["size"]
        n = F.size(v).cast("double")
        uniformity = F.lit(0.0)
        for b in range(_BINS):
            low, high = F.ceil(size * b / _BINS), F.ceil(size * (b + 1) / _BINS)
            expected = n * (high - low) / size
            seen = F.size(F.filter(v, _between(low, high)))
            uniformity = uniformity + (seen - expected) * (seen - expected) / expected
        upper = F.transform(v, lambda i: (i * 2 >= size).cast("int"))
        changes = let(upper, lambda u: F.size(F.filter(u, lambda s, k: (k > 0) & (s != F.get(u, k - 1)))))
        runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        middle, variance = (size - 1) / 2.0, (size * size - 1) / 12.0
        products = F.aggregate(
            F.transform(v, lambda i, k: F.when(k > 0, (i - middle) * (F.get(v, k - 1) - middle)).otherwise(0.0)),
            F.lit(0.0),
            lambda total, p: total + p,
        )
        serial = products / (variance * F.sqrt(n - 1))
        half = (uniformity + runs * runs + serial * serial) / 2
        return F.exp(-half) * (1 + half)

    places = F.transform(F.split(value, ""), lambda c: F.instr(alphabet, c) - 1)
    return let(F.struct(places.alias("v"), F.length(alphabet).alias("size")), tested)


def _candidates(text: Column) -> Column:
    """Long strings holding letters, with their test stratum and p-value."""

    def judged(m: Column) -> Column:
        name, alphabet = F.lit("other"), F.lit("")
        for encoding, characters, letters in reversed(ENCODINGS):
            fits = m["value"].rlike(f"^[{characters}]+$")
            name = F.when(fits, F.lit(encoding)).otherwise(name)
            alphabet = F.when(fits, F.lit(letters)).otherwise(alphabet)
        band = F.when(F.length(m["value"]) < 20, "brief").when(F.length(m["value"]) < 32, "short").when(F.length(m["value"]) < 64, "medium").otherwise("long")
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            F.concat_ws("/", name, band, F.when(~m["value"].rlike("[0-9]"), "letters")).alias("stratum"),
            let(alphabet, lambda a: _random_p_value(m["value"], a)).alias("p"),
        )

    mixed = F.filter(_matches(text, _CANDIDATE), lambda m: m["value"].rlike("[A-Za-z]"))
    return F.transform(mixed, judged)


def _cleared_below(found: DataFrame, rate: float) -> dict[str, float]:
    """Per stratum the p-value up to which strings are rejected as random.

    P-values are counted on a fixed logarithmic grid, so only strata times grid
    steps are brought together, whatever the number of strings.
    """
    strings = found.select(F.explode("candidates").alias("c")).select("c.stratum", "c.p")
    step = F.floor(-F.log10(F.greatest("p", F.lit(1e-300))) * _STEPS_PER_DECADE).cast("int")
    counted = strings.groupBy("stratum", step.alias("step")).agg(F.count("*").alias("n"))
    stratum = Window.partitionBy("stratum")
    upto = F.sum("n").over(stratum.orderBy(F.desc("step")))
    bound = F.pow(F.lit(10.0), -F.col("step") / _STEPS_PER_DECADE)  # no p-value of the step is above it
    passed = counted.select("stratum", bound.alias("bound"), upto.alias("upto"), F.sum("n").over(stratum).alias("all"))
    limits = passed.where(F.col("bound") <= rate * F.col("upto") / F.col("all")).groupBy("stratum").agg(F.max("bound"))
    return {stratum: limit for stratum, limit in limits.collect()}  # one row per stratum


def _apart(spans: Column, others: Column) -> Column:
    """The spans that touch none of ``others``, which may overlap one another; the spans may not.

    A span is touched when another that starts before its end reaches past its start.
    So each span is put where it ends among the starts of the others, and compared
    with the furthest end up to there.
    """

    def event(at: str, is_other: bool) -> Callable[[Column], Column]:
        return lambda s: F.struct(s[at].alias("at"), F.lit(is_other).alias("other"), s.alias("span"))

    def free(events: Column) -> Column:
        ends = F.transform(events, lambda e: F.when(e["other"], e["span"]["end"]).otherwise(0))
        reach = running(ends, F.lit(0), F.greatest)
        alone = let(reach, lambda r: F.filter(events, lambda e, i: ~e["other"] & (F.get(r, i) <= e["span"]["start"])))
        return F.transform(alone, lambda e: e["span"])

    events = F.concat(F.transform(spans, event("end", False)), F.transform(others, event("start", True)))
    return let(F.sort_array(events), free)


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """``(<id_col>, base, random)`` per row of ``docs``: arrays of ``(start, kind, end)``.

    ``base`` holds the pattern matches in order of start, then kind (its place in
    ``KINDS``); ``random`` the strings judged random that touch no base span. A
    null text counts as empty and has no spans; repeated rows are each reported;
    other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(_matches(text, _ASSIGN), lambda m: F.length(m["value"]) >= _SHORTEST_ASSIGNED)
    base = F.concat(
        _as_spans(assigned, "assign"), _as_spans(_matches(text, _ACCESS), "access"), _as_spans(_matches(text, _HEX), "hex")
    )
    found = stored(
        docs.select(F.col(id_col), F.sort_array(base).alias("base"), _candidates(text).alias("candidates")), "secrets"
    )
    limits = _cleared_below(found, rate)
    limit = F.lit(0.0)
    if limits:
        by_stratum = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in limits.items()))

    def is_random(c: Column) -> Column:
        return c["p"] > (F.coalesce(F.try_element_at(by_stratum, c["stratum"]), F.lit(0.0)) if limits else limit)

    random = _as_spans(F.filter("candidates", is_random), "random")
    return found.select(id_col, "base", _apart(random, F.col("base")).alias("random"))


def listed_spans(found: DataFrame) -> tuple[Column, Column]:
    """The base spans and all spans as ``kind:start:end`` lists joined by commas."""
    return _listed(F.col("base")), _listed(F.sort_array(F.concat("base", "random")))
