"""Quality rules: a table of thresholds on ratios of a text's words, symbols,
stop words and lines.

The table is compiled into one projection of built-in Spark expressions, so
texts never leave the JVM and a rule is added by adding a row.  Stop words are
looked up as written or capitalised; a text all in capitals has none.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table


class Rule(NamedTuple):
    """Fails a text whose ``numerator / denominator`` is under ``least`` or
    over ``most``; a text with a zero denominator passes."""

    name: str
    numerator: str
    denominator: str
    least: float | None = None
    most: float | None = None


#: Texts this short, or made up this far of repeated phrases, fail before any
#: other rule is asked.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

RULES = (
    Rule("word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.02),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = """
a and are as at be by for from has have he in is it not of on or she that the they this to was were with
aber auch auf aus bei das dem den der des die ein eine er es ich im ist mit nicht sich sie sind und von war zu
au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une
al como con de del el en es la las lo los más no para pero por que se sin su un una y
""".split()

_WHITE = " \t\n\x0b\x0c\r"
_SYMBOLS = "#*$%&|<>"
_MARKS = ".,;:!?"
_WORD_BREAK = r"[\x20\x09-\x0D]+"
#: Words in the phrases that count as repeated.
_PHRASE_WORDS = 3


def _characters(text: Column, without: str) -> Column:
    return F.length(F.translate(text, without, ""))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a phrase found twice or more.

    Phrases are sorted so that equal ones are neighbours; the places of those
    with an equal neighbour, in order, each cover the words that the place
    before left uncovered.  Phrases are compared by 64-bit hashes, within one
    text only.  ``words`` has to be a column, not an expression, or it would be
    computed anew for every word.
    """

    def phrase(word: Column, place: Column) -> Column:
        rest = [F.get(words, place + k) for k in range(1, _PHRASE_WORDS)]
        return F.struct(F.xxhash64(word, *rest).alias("phrase"), place.alias("place"))

    phrases = F.slice(F.transform(words, phrase), 1, F.greatest(F.size(words) - (_PHRASE_WORDS - 1), F.lit(0)))

    def again(ordered: Column) -> Column:
        def equal_neighbour(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["phrase"], F.get(ordered, i + 1)["phrase"]
            return x["phrase"].eqNullSafe(before) | x["phrase"].eqNullSafe(after)

        return F.transform(F.filter(ordered, equal_neighbour), lambda x: x["place"])

    places = F.sort_array(F.transform(F.array(F.sort_array(phrases)), again)[0])
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("covered"), F.lit(-_PHRASE_WORDS).alias("last")),
        lambda s, p: F.struct(
            (s["covered"] + F.least(F.lit(_PHRASE_WORDS), p - s["last"])).alias("covered"), p.alias("last")
        ),
        lambda s: s["covered"],
    )


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that rules compare, each a long: ``n_words``
    and the code points in them (``word_chars``), ``n_symbols``,
    ``n_stop_words``, ``n_lines`` that hold a word, ``n_dup_lines`` that equal
    an earlier one of them, and ``n_repeat_words`` inside repeated phrases.

    A null text counts as an empty one.  Columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        whole.alias("text"),
        F.array_remove(F.split(whole, _WORD_BREAK), "").alias("words"),
        lines.alias("lines"),
    )
    stops = [form for word in dict.fromkeys(STOP_WORDS) for form in (word, word.capitalize())]
    counts = {
        "n_words": F.size("words"),
        "word_chars": _characters(F.col("text"), _WHITE),
        "n_symbols": F.length("text") - _characters(F.col("text"), _SYMBOLS),
        "n_stop_words": F.size(F.filter("words", lambda word: F.translate(word, _MARKS, "").isin(stops))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    counted = split.select("row", F.struct(*[count.cast("long").alias(name) for name, count in counts.items()]).alias("counts"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in counts]
    return counted.select(*kept, "counts.*")


def compiled(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a row of :func:`measures` fails, in order."""

    def failed(rule: Rule) -> Column:
        top, bottom = F.col(rule.numerator), F.col(rule.denominator)
        outside = F.lit(False)
        if rule.least is not None:
            outside |= top < bottom * F.lit(rule.least)
        if rule.most is not None:
            outside |= top > bottom * F.lit(rule.most)
        return F.when((bottom > 0) & outside, F.lit(rule.name))

    return F.array_compact(F.array(*map(failed, rules))) if rules else F.array().cast("array<string>")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """:func:`measures` of every row, then ``base_failed`` (too short or too
    repetitive), ``failed_rules`` and ``kept``, true if nothing failed.

    Rows are judged one by one, so repeated rows get equal verdicts and an
    empty table gives no rows; null and empty texts are too short.
    """
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    judged = measures(docs, text).withColumns(
        {"base_failed": (F.col("n_words") < MIN_WORDS) | repetitive, "failed_rules": compiled(rules)}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines", "failed_rules",
    )
