"""Quality rules whose thresholds have a proven risk.

Each rule rejects documents in which one ratio is too high.  Its threshold is
learnt per stratum (language) from labelled documents, with this guarantee: at
confidence ``1 - ERROR`` over all strata together, the rules together reject at
most the share ``RISK`` of a stratum's good documents.  Each rule may use an
equal part of that share.

Candidate thresholds are tested from the mildest to the strictest.  One passes
if so few labelled good documents exceed it that a true share of the rule's part would
show as few with a probability (exact binomial) of at most ``ERROR``, divided
by the number of strata and rules; the first that fails ends the sequence, so
testing many candidates costs no confidence.  Of those that pass, the one with
the best balance is used: bad documents caught, less ``COST`` times the good
ones rejected.  A stratum with too few labels for any proof has no threshold.

Everything runs in DataFrame functions.

Defined results: null and empty texts have no words and fail the base test;
rows with equal or null ids are judged one by one; documents without a
language are a stratum of their own; other columns are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripspark.llm.probability import binomial_at_most, let
from tripspark.llm.tables import written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
RISK, ERROR, COST = 0.05, 0.05, 10
#: Candidate thresholds per rule: multiples of 1 / STEPS, up to 1.
STEPS = 100
#: The counts whose ratio each rule looks at.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "shouts": ("n_shouts", "n_words"),
    "lines": ("n_dup_lines", "n_lines"),
    "repeats": ("n_repeat_words", "n_words"),
}


def _step(rule: str) -> Column:
    """A rule's ratio in steps, rounded up; 0 for a document without words."""
    ratio = F.coalesce(F.try_divide(*map(F.col, RULES[rule])), F.lit(0.0))
    return F.ceil(F.least(ratio, F.lit(1.0)) * STEPS).cast("int")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window occurring twice or more."""
    def windows(words: Column) -> Column:
        following = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        hashed = F.zip_with(following, F.slice(words, 3, F.size(words)), lambda x, c: F.xxhash64(x["a"], x["b"], c))
        return F.sort_array(F.transform(F.slice(hashed, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                                        lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def repeated(sorted_: Column) -> Column:
        """Places of windows equal to a neighbour in hash order."""
        same = F.zip_with(sorted_, F.slice(sorted_, 2, F.size(sorted_)),
                          lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
        return F.array_sort(F.array_distinct(F.flatten(F.filter(same, lambda x: x.isNotNull()))))

    def covered(places: Column) -> Column:
        return F.aggregate(places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
                           lambda a, at: F.struct((a["n"] + F.least(F.lit(3), at - a["last"])).alias("n"), at.alias("last")),
                           lambda a: a["n"])

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(
        covered(let(let(words, windows), repeated)))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """``id, stratum`` and the counts that the rules use, per document."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    parts = docs.select(F.col(id_col).alias("id"), F.col(stratum_col).alias("stratum"),
                        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
                        F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD))).alias("lines"),
                        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
                        F.regexp_count(text, F.lit(r"!+(?=[\x20\x09-\x0D]|\z)")).cast("long").alias("n_shouts"))
    return parts.select(
        "id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"), "n_shouts", F.size("lines").cast("long").alias("n_lines"))


def _ratios(measured: DataFrame) -> DataFrame:
    """A row per document and rule."""
    pairs = [F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step")) for rule in RULES]
    return measured.withColumn("ratio", F.explode(F.array(*pairs))).select("*", "ratio.*").drop("ratio")


def thresholds(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """``stratum, rule, cutoff`` (in steps; higher ratios are rejected) for the
    strata and rules that allow one.  ``labels``: ``id, good`` (boolean)."""
    risk = RISK / len(RULES)
    counts = (_ratios(measured.join(labels.where("good is not null"), "id")).groupBy("stratum", "rule", "step")
              .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    every = (counts.groupBy("stratum", "rule").agg(F.sum("good").alias("all_good"))
             .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(STEPS)))))
    tests = max(1, counts.select("stratum", "rule").distinct().count())
    named = every.join(counts.withColumnRenamed("stratum", "s"),
                       F.col("stratum").eqNullSafe(F.col("s")) & (every.rule == counts.rule) & (every.step == counts.step), "left")
    named = named.select("stratum", every.rule, every.step, "all_good", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "bad")))
    above = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    risky = (named.withColumn("good_out", F.sum("good").over(above) - F.col("good"))
             .withColumn("bad_out", F.sum("bad").over(above) - F.col("bad"))
             .withColumn("proven", (F.col("good_out") < risk * F.col("all_good"))
                         & (binomial_at_most(F.least("good_out", F.floor(risk * F.col("all_good"))), F.col("all_good"), risk)
                            <= ERROR / tests))
             .withColumn("passed", F.min("proven").over(above)))
    value = F.col("bad_out") - COST * F.col("good_out")
    return (risky.where("passed").groupBy("stratum", "rule")
            .agg(F.max(F.struct(value.alias("value"), "step")).alias("best"))
            .where("best.value > 0").select("stratum", "rule", F.col("best.step").alias("cutoff")))


def apply_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                stratum_col: str = "lang") -> DataFrame:
    """One row per document: its id, the counts of ``measure``, ``base_failed``
    (under 50 words, or over half of them repeated), ``kept``, and the ``broken``
    rules.  ``labels``: ``id, good``."""
    measured = written(measure(docs, id_col, text_col, stratum_col), "rule-counts")
    cutoffs = (thresholds(measured, labels).groupBy("stratum")
               .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
               .withColumnRenamed("stratum", "s"))
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("s")), "left")
    broken = F.array_compact(F.array(*(
        F.when(_step(rule) > F.col("cutoffs")[rule], F.lit(rule)) for rule in RULES)))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.size(broken) == 0)).alias("kept"), broken.alias("broken"))
