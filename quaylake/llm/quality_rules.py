"""Quality rules whose cutoffs are learned under a guarantee.

Fixed rules judge every document by simple measures of its text: too few words,
too much repeated wording. Further rules have a choice of cutoffs. A cutoff may
be used only if documents labelled as good show, by an exact binomial test, that
it rejects few good documents. The test is made for every stratum (language) by
itself and corrected for the number of strata and rules, so all cutoffs in use
keep their promise together. Of those allowed, the one that best tells bad from
good documents is used; a stratum with too few labels gets none."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import lookup_join, stored_small
from ..session import Workspace
from ..sources.tables import read_table

# Documents below this number of words fail, and those with more than this share of repeated wording.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
# Most good documents of a stratum that all learned rules together may reject, and
# the chance that any of the promises is broken.
FALSE_REJECTION, MISTAKE = 0.05, 0.05
# Measures and their possible cutoffs, from the mildest to the strictest; a document
# is rejected above the cutoff, or below it where the cutoffs rise.
RULES = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05),
    "repeated_lines": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1),
    "repeated_words": (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1),
    "long_words": (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0, 6.5, 6.0),
    "short_words": (1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5),
}


def window_prints(words: Column) -> Column:
    """The 64-bit hash of every window of three words."""
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2]))


def sorted_prints(prints: Column) -> Column:
    """print and place of every window, equal ones together; none if no window occurs twice."""
    places = F.transform(prints, lambda x, i: F.struct(x.alias("print"), i.alias("at")))
    return F.when(F.size(F.array_distinct(prints)) < F.size(prints), F.sort_array(places))


def repeated_starts(windows: Column) -> Column:
    """Places of the windows that occur at least twice, ascending."""
    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.get(windows, k)["print"] == x["print"], F.lit(False))

    return F.sort_array(F.transform(F.filter(windows, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["at"]))


def covered_words(starts: Column) -> Column:
    """Number of words in windows of three that begin at `starts`: three for each,
    less those that the window before it covers too."""
    return F.aggregate(starts, F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n")), lambda a, at: F.struct(
        at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")), lambda a: a["n"])


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """doc_id, stratum (empty for NULL, else marked by a "="), the counts of every
    document, and whether the fixed rules reject it.

    Each step is a projection of its own, whose arrays the next one names several
    times: so Spark computes them once for each document, in compiled code."""
    text, words, lines = F.coalesce("text", F.lit("")), F.col("words"), F.col("lines")
    counts = {"n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")), "n_symbols": F.col("n_symbols"),
              "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)), "n_lines": F.size(lines)}
    return (docs.select("doc_id", F.coalesce(F.concat(F.lit("="), F.col(stratum)), F.lit("")).alias("stratum"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
                        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).alias("n_symbols"))
            .select("doc_id", "stratum", *[c.cast("long").alias(name) for name, c in counts.items()],
                    window_prints(words).alias("prints"))
            .withColumn("windows", sorted_prints(F.col("prints")))
            .withColumn("n_repeat_words", F.coalesce(covered_words(repeated_starts(F.col("windows"))), F.lit(0)))
            .drop("prints", "windows")
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) |
                        (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))))


def rule_values() -> dict[str, Column]:
    """The measure of every rule, from the columns of `measured`."""
    words = F.greatest("n_words", F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeated_words": F.col("n_repeat_words") / words,
            "long_words": F.col("word_chars") / words, "short_words": F.col("word_chars") / words}


def breaks(rule: str, value: Column, cutoff: Column) -> Column:
    """True if the rule with this cutoff rejects the value."""
    return value < cutoff if RULES[rule][0] < RULES[rule][-1] else value > cutoff


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, taken eight steps further up where it is exact to ten digits."""
    z = n + 9.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    steps = F.lit(0.0)
    for i in range(1, 9):
        steps = steps + F.log(n + float(i))
    return series - steps


def chance_of_at_most(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for a binomial X of n trials with chance p, for k below n * p; 1 from there on.

    Terms are summed from the k-th down. They shrink faster than those of a normal
    curve, so 40 standard deviations on nothing is left that a double could hold."""
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p))
    down = F.sequence(F.lit(0).cast("long"), F.least(k, F.ceil(40 * F.sqrt(n)).cast("long")))
    terms = F.aggregate(down, F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")), lambda a, i: F.struct(
        (a["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)).alias("term"), (a["sum"] + a["term"]).alias("sum")))
    return F.when(k < n * p, F.least(first * terms["sum"], F.lit(1.0))).otherwise(1.0)


def learned_cutoffs(judged: DataFrame, false_rejection: float = FALSE_REJECTION, mistake: float = MISTAKE) -> DataFrame:
    """stratum and one column per rule with its cutoff (NULL: rule not in use).

    `judged` has the columns of `measured` and `good` (1 or 0) for the labelled
    documents; only those that pass the fixed rules count. Cutoffs are not taken
    from the data, so all good documents can serve to test them. A stricter cutoff
    rejects all that a milder one does, so each rule needs one correction, not one
    for each of its cutoffs."""
    values, good = rule_values(), F.col("good") == 1
    tried = [F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cutoff"),
                      F.count_if(good & breaks(rule, values[rule], F.lit(cut))).alias("lost"),
                      F.count_if(~good & breaks(rule, values[rule], F.lit(cut))).alias("caught"))
             for rule, cutoffs in RULES.items() for cut in cutoffs]
    counts = Workspace(judged.sparkSession, "quality-cutoffs").store(
        judged.where("not base_failed").groupBy("stratum").agg(
            F.count_if(good).alias("n_good"), F.count_if(~good).alias("n_bad"), F.array(*tried).alias("tried")), "counts")
    tests = max(counts.count(), 1) * len(RULES)
    chance = chance_of_at_most(F.col("t.lost"), F.col("n_good"), false_rejection / len(RULES))
    gain = F.col("t.caught") / F.greatest("n_bad", F.lit(1)) - F.col("t.lost") / F.greatest("n_good", F.lit(1))
    strict = {rule: F.when(F.col("t.rule") == rule, F.col("t.cutoff") * (1 if cuts[0] > cuts[-1] else -1))
              for rule, cuts in RULES.items()}
    mildest = F.coalesce(*strict.values())
    best = [F.max_by(F.when(F.col("t.rule") == rule, F.col("t.cutoff")),
                     F.when(F.col("t.rule") == rule, F.struct(gain, mildest))).alias(rule) for rule in RULES]
    return (counts.withColumn("t", F.explode("tried")).where((chance <= mistake / tests) & (gain > 0))
            .groupBy("stratum").agg(*best))


def judged_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Every row of `docs` (doc_id, text and the column `stratum`) with its counts,
    `base_failed` and `kept`, from `labels` (doc_id, quality: 1 good, 0 bad).

    Whole texts are read; NULL is an empty text and fails. Repeated rows are judged
    alike. A NULL stratum is one of its own. Labels that are NULL or contradict each
    other are left out; without labels only the fixed rules apply. An empty table
    gives an empty result. Other columns are not read."""
    rows = Workspace(docs.sparkSession, "quality").store(measured(docs, stratum), "measured")
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id")
             .agg(F.min("quality").alias("good"), F.max("quality").alias("most")).where("good = most").drop("most"))
    cutoffs, n = stored_small(learned_cutoffs(rows.join(known, "doc_id")))
    found = lookup_join(rows, cutoffs, "stratum", "left", n, "doc_id")
    values = rule_values()
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(breaks(rule, values[rule], F.col(f"`{rule}`")), F.lit(False))
    return found.withColumn("kept", ~F.col("base_failed") & ~rejected).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs learned for each language."""
    return judged_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
