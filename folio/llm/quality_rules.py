"""Rule-based quality filtering from one table of thresholds.

``RULES`` lists measures of a text and the range each has to lie in.  The whole
table compiles into a single projection of built-in functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Very common function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with as on was by be at or an this from "
    "der die das und in den von zu mit ist im auf für nicht ein eine des dem sich "
    "le la les de des et en un une du est que qui dans pour par sur au "
    "el los las de y en un una que del se por con para es lo su al"
).split()

WINDOW = 5
_WHITE = r"[\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """A text passes if ``measure`` lies between ``low`` and ``high``, both included."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("length", "n_words", low=10),
    Rule("mean_word_length", "word_chars / n_words", low=1.5, high=20),
    Rule("symbols", "n_symbols / n_words", high=0.25),
    Rule("stop_words", "n_stop_words / n_words", low=0.02),
    Rule("repeated_lines", "n_dup_lines / n_lines", high=0.5),
    Rule("repeated_words", "n_repeat_words / n_words", high=0.2),
)


def _let(value: Column, use) -> Column:
    """``use(value)``, with the value worked out once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that occurs again in the text."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def again(sorted_windows: Column) -> Column:
        """Positions of the windows that have an equal neighbour in hash order."""
        return F.array_sort(
            F.transform(
                F.filter(
                    sorted_windows,
                    lambda w, i: (F.get(sorted_windows, i + 1).hash == w.hash) | ((i > 0) & (F.get(sorted_windows, F.greatest(i, F.lit(1)) - 1).hash == w.hash)),
                ),
                lambda w: w.at,
            )
        )

    def covered(at: Column) -> Column:
        """Each window covers ``WINDOW`` words, less what the next one covers too."""
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        windows = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_let(_let(windows, again), covered))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_let(hashes, count))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return the id and the measures of each whole text that ``RULES`` refers to.

    A word is a run of anything but ASCII white space, a line what lies between
    line feeds.  Null counts as an empty text, all of whose measures are 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda part: part != ""
    parts = docs.select(
        F.col(id_col),
        text.alias("text"),
        F.filter(F.split(text, _WHITE), has_word).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.rtrim(line, F.lit(" \t\x0b\f\r")) != "").alias("lines"),
    )
    long = lambda column: column.cast("long")
    return parts.select(
        id_col,
        long(F.size("words")).alias("n_words"),
        long(F.char_length(F.array_join("words", ""))).alias("word_chars"),
        long(F.char_length("text") - F.char_length(F.regexp_replace("text", r"[#*$%&|<>]+", ""))).alias("n_symbols"),
        long(F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        long(_repeat_words(F.col("words"))).alias("n_repeat_words"),
        long(F.size(F.filter("words", lambda w: w.isin(STOP_WORDS)))).alias("n_stop_words"),
        long(F.size("lines")).alias("n_lines"),
    )


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed``, the names of the rules that a text breaks, from its measures.

    A ratio without a denominator is null and breaks no rule.
    """
    broken = []
    for rule in rules:
        value = F.expr("{} / nullif({}, 0)".format(*rule.measure.split(" / "))) if " / " in rule.measure else F.expr(rule.measure)
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        broken.append(F.when(outside, rule.name))
    return measured.withColumn("failed", F.array_compact(F.array(*broken)))
