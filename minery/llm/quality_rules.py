"""Quality rules whose cutoffs come with a guarantee.

A rule rejects documents whose score is above a cutoff. How strict may the rules
be? Labelled documents answer: half of them propose sets of cutoffs, one for each
rule, and the other half, held out, test them. A set is used only if an exact
binomial bound shows that its rules together reject at most a small share of good
documents in the stratum. The sets of a stratum grow looser step by step, and a
looser set never rejects more, so testing several costs no confidence. The error
allowed is divided among the strata alone, so that with the stated confidence
every stratum keeps its promise. Without enough labels nothing is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minery.llm.tables import WORD_PATTERN, materialize

SYMBOLS = "[#*$%&|<>]"
# Score of each rule from the measures of a text; higher is worse.
RULES = {
    "symbols": "n_symbols / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "repeats": "n_repeat_words / greatest(n_words, 1)",
}
# Sets of cutoffs, strictest first: a quantile of good documents' scores, and its multiple.
PROPOSED = ((0.995, 1.0), (0.999, 1.0), (1.0, 1.0), (1.0, 1.5), (1.0, 2.0), (1.0, 3.0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol, capital and repetition counts of ``text``; a null text has none.

    ``n_repeat_words`` counts words inside any window of three words that occurs
    twice or more in the text, ``n_dup_lines`` lines with a word that equal an
    earlier line.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    df = docs.withColumn("_words", F.regexp_extract_all(whole, F.lit(WORD_PATTERN), 0))
    df = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    rest = lambda c, k: F.slice(c, k, F.greatest(F.size(c), F.lit(1)))
    two = F.zip_with("_hashes", rest("_hashes", 2), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    windows = F.zip_with(two, rest("_hashes", 3), lambda ab, c: F.when(c.isNotNull(), F.xxhash64(ab, c)))
    # Sorted by hash, equal windows are neighbours.
    df = df.withColumn("_windows", F.sort_array(F.filter(
        F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))), lambda w: w["hash"].isNotNull())))
    same_next = F.zip_with("_windows", rest("_windows", 2), lambda a, b: F.coalesce(a["hash"] == b["hash"], F.lit(False)))
    df = df.withColumn("_same", same_next)
    repeated = F.zip_with(F.zip_with("_windows", "_same", lambda w, s: F.struct(w["at"].alias("at"), s.alias("next"))),
                          F.concat(F.array(F.lit(False)), F.col("_same")),
                          lambda w, before: F.when(w["next"] | before, w["at"]))
    df = df.withColumn("_starts", F.array_sort(F.array_compact(repeated)))
    # Windows that overlap share words.
    covered = F.aggregate(F.zip_with("_starts", rest("_starts", 2), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
                          F.lit(0).cast("long"), lambda total, n: total + n.cast("long"))
    df = df.withColumn("_lines", F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD_PATTERN)))
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered,
    }).drop("_words", "_hashes", "_windows", "_same", "_starts", "_lines")


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """The exact chance of at most ``k`` hits in ``n`` draws of chance ``p``, summed in logarithms."""
    first = n * F.log(1 - p)
    odds = F.log(p / (1 - p))
    more = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(k, F.lit(1))),
        F.struct(first.alias("term"), F.exp(first).alias("total")),
        lambda s, i: F.struct((s["term"] + F.log((n - i + 1) / i) + odds).alias("term"),
                              (s["total"] + F.exp(s["term"] + F.log((n - i + 1) / i) + odds)).alias("total")),
        lambda s: s["total"])
    return F.when(k == 0, F.exp(first)).otherwise(more)


def certified_cutoffs(labelled: DataFrame, rules: dict[str, str], max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """The cutoff per ``stratum`` and ``rule`` of the strictest safe set.

    ``labelled`` has ``doc_id``, ``stratum``, ``good`` and the measures; scores are
    never negative. All rules together reject at most ``max_loss`` of a stratum's good
    documents, in every stratum at once, with confidence ``1 - error``. Strata without
    a safe set have no row.
    """
    scores = F.array(*[F.expr(score).cast("double") for score in rules.values()])
    good = materialize(
        labelled.where("good").select("stratum", (F.pmod(F.xxhash64(F.lit("half"), F.col("doc_id")), F.lit(2)) == 0).alias("proposes"),
                                      scores.alias("scores")), "good-scores")
    quantiles = F.array(*[F.percentile_approx(F.col("scores")[i], [q for q, _ in PROPOSED], 10000) for i in range(len(rules))])
    sets = F.array(*[F.array(*[F.col("quantiles")[i][step] * times for i in range(len(rules))])
                     for step, (_, times) in enumerate(PROPOSED)])
    proposed = good.where("proposes").groupBy("stratum").agg(quantiles.alias("quantiles")).select("stratum", sets.alias("sets"))
    rejected = F.exists(F.zip_with("scores", "cutoffs", lambda score, cutoff: score > cutoff), lambda above: above)
    counted = (good.where("NOT proposes").join(F.broadcast(proposed), "stratum")
               .select("stratum", "scores", F.posexplode("sets").alias("step", "cutoffs"))
               .groupBy("stratum", "step", "cutoffs").agg(F.count(F.lit(1)).alias("n"), F.count_if(rejected).alias("lost")))
    limit = F.lit(max_loss)
    # A stratum too small to pass even without a loss can't break the promise, so it takes no share of the error.
    able = (F.col("step") == 0) & (F.pow(1 - limit, F.col("n")) <= error)
    tested = counted.withColumn("tests", F.count_if(able).over(Window.partitionBy()))
    # More losses than the limit expects can't pass, so their sums are not worth taking.
    safe = tested.where(F.col("lost") <= F.col("n") * limit).where(
        binomial_tail(F.col("lost"), F.col("n"), limit) <= error / F.greatest("tests", F.lit(1)))
    names = F.array(*[F.lit(name) for name in rules])
    return (safe.groupBy("stratum").agg(F.min_by("cutoffs", "step").alias("cutoffs"))
            .select("stratum", F.explode(F.map_from_arrays(names, "cutoffs")).alias("rule", "cutoff")))


def apply_rules(measured: DataFrame, cutoffs: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``broken``, the names of the rules whose cutoff a row of ``measured`` passes."""
    table = cutoffs.groupBy(F.col("stratum").alias("_of")).agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("_cutoffs"))
    broken = F.array_compact(F.array(*[F.when(F.expr(score) > F.element_at("_cutoffs", name), F.lit(name)) for name, score in rules.items()]))
    return (measured.join(table, measured.stratum == F.col("_of"), "left")
            .withColumn("broken", F.coalesce(broken, F.array().cast("array<string>"))).drop("_of", "_cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, min_words: int = 50, max_repeated: float = 0.5,
                  max_loss: float = 0.05, error: float = 0.05) -> DataFrame:
    """Measures, ``base_failed``, ``broken`` and ``kept`` for every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    A text fails outright with fewer than ``min_words`` words or more than
    ``max_repeated`` of its words in repeated windows. The rest is judged by rules
    certified per language from ``labels`` (``doc_id``, ``quality``); a document with
    several labels counts as good if any says so. A null language is a stratum too.
    """
    measured = materialize(measure(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), "text")).drop("text"), "measured")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    rated = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    # Documents that fail anyway are not what the rules decide about.
    cutoffs = materialize(certified_cutoffs(measured.where(~failed).join(rated, "doc_id"), RULES, max_loss, error), "cutoffs")
    judged = apply_rules(measured, cutoffs, RULES).withColumn("base_failed", failed)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken") == 0))
