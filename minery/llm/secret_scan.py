"""Find secrets in texts: known patterns, and random strings by character models.

Passwords in assignments, access keys and long hex strings have a form of their
own. Other keys only look random. For these, two first-order Markov models over
characters are trained from labelled samples, one of random strings (the values
that the known patterns find) and one of ordinary identifiers; a long token is a
secret when the random model explains it far better.

A text is scanned once. What it holds becomes rows of lengths and matches, so
positions are running sums and no step depends on how long a text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minery.llm.tables import materialize

# Kinds in the order that breaks ties between spans. Group 2 of ``assign`` is the value.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}", "random": "[A-Za-z0-9+/_=-]{20,}"}
KINDS = list(PATTERNS)
MIN_VALUE = 8  # characters of an assigned value
IDENTIFIER = "[A-Za-z0-9+/_=-]{8,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
LEAN = 300  # sightings of a character that its overall frequency is worth


def _pairs(value: Column) -> Column:
    """All pairs of neighbouring characters; the value is split once, so long ones take no longer a character."""
    letters = F.split(value, "")
    return F.zip_with(F.slice(letters, 1, F.char_length(value) - 1), F.slice(letters, 2, F.char_length(value) - 1),
                      lambda first, second: F.concat(first, second))


def train(samples: DataFrame) -> DataFrame:
    """Log-likelihood ratios ``pair``, ``ratio`` of random to ordinary, from ``value`` and ``is_random``.

    Has a row for every pair of ``ALPHABET``. A transition seen rarely leans on how
    common its second character is.
    """
    seen = (samples.where(F.char_length("value") > 1).select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
            .groupBy("pair").agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")))
    letters = F.split(F.lit(ALPHABET), "")
    every = (samples.sparkSession.range(1).select(F.explode(letters).alias("first"))
             .select("first", F.explode(letters).alias("second")).withColumn("pair", F.concat("first", "second")))
    counts = every.join(seen, "pair", "left").fillna(0, ["random", "ordinary"])

    def share(kind: str) -> Column:
        total = lambda *by: F.sum(kind).over(Window.partitionBy(*by))
        common = (total("second") + 1) / (total() + len(ALPHABET))
        return (F.col(kind) + LEAN * common) / (total("first") + LEAN)

    return counts.select("pair", (F.log(share("random")) - F.log(share("ordinary"))).alias("ratio"))


def score(tokens: DataFrame, model: DataFrame) -> DataFrame:
    """The summed log-likelihood ``ratio`` of every ``value`` of ``tokens``, by its ``token``, a hash that must be distinct.

    Only the hash accompanies a value's characters, so a long value costs no more per
    character. Characters outside ``ALPHABET`` say nothing.
    """
    # The model is bounded by the alphabet, so it goes to every task.
    return (tokens.select("token", F.explode(_pairs(F.col("value"))).alias("pair")).join(F.broadcast(model), "pair", "left")
            .groupBy("token").agg(F.coalesce(F.sum("ratio"), F.lit(0.0)).alias("ratio")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_ratio: float = 12.0,
                 sample_documents: int = 5000) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (start, kind_no, end) in order.

    Positions count characters from 0, ends are exclusive. Kinds are numbered as in
    ``KINDS``. A token is reported as ``random`` if it overlaps no other span and its
    log-likelihood ratio reaches ``min_ratio``. Identifiers for training come from
    about ``sample_documents`` documents, secrets from all. Null and empty texts
    have no spans; repeated rows have the same ones.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = [F.struct(F.lit(no).alias("kind_no"),
                      F.transform(F.split(whole, p, -1), lambda part: F.char_length(part)).alias("gaps"),
                      F.regexp_extract_all(whole, F.lit(p), 0).alias("matches"),
                      F.regexp_extract_all(whole, F.lit(p), F.lit(2 if kind == "assign" else 0)).alias("values"))
             for no, (kind, p) in enumerate(PATTERNS.items())]
    # Equal id and text mean equal spans, so this pair identifies a row well enough.
    row = F.struct(F.xxhash64(id_col, text).alias("x"), F.xxhash64(F.lit("row"), F.col(id_col), F.col(text)).alias("y"))
    scanned = materialize(docs.select(F.col(id_col), row.alias("row"), F.filter(
        F.array(*found), lambda k: F.size(k["matches"]) > 0).alias("found")), "scanned")

    so_far = Window.partitionBy("row", "kind_no").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    width = F.char_length("match.matches")
    hits = materialize(
        scanned.where(F.size("found") > 0).dropDuplicates(["row"]).select("row", F.explode("found").alias("f"))
        .select("row", "f.kind_no", F.posexplode(F.arrays_zip("f.gaps", "f.matches", "f.values")).alias("place", "match"))
        .where("match.matches IS NOT NULL").withColumn("end", F.sum(F.col("match.gaps") + width).over(so_far))
        .select("row", "kind_no", (F.col("end") - width).alias("start"), "end", F.col("match.values").alias("value"))
        .where((F.col("kind_no") != 0) | (F.char_length("value") >= MIN_VALUE)), "hits")

    known, candidates = hits.where(F.col("kind_no") < 3), hits.where(F.col("kind_no") == 3).withColumn("token", F.md5("value"))
    every = scanned.count() // sample_documents + 1
    rest = F.regexp_replace(whole, "|".join(PATTERNS[kind] for kind in KINDS[:3]), " ")
    ordinary = (docs.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0)
                .select(F.explode(F.regexp_extract_all(rest, F.lit(IDENTIFIER), 0)).alias("value"), F.lit(False).alias("is_random")))
    model = materialize(train(known.select("value", F.lit(True).alias("is_random")).unionByName(ordinary)), "characters")
    random = score(candidates.select("token", "value").dropDuplicates(["token"]), model).where(F.col("ratio") >= min_ratio)

    # In order of start, a token overlaps a known span only if it starts before an earlier end
    # or ends after a later start.
    ordered = known.unionByName(candidates.join(random.select("token"), "token", "left_semi").select(*known.columns))
    by_start = Window.partitionBy("row").orderBy("start", "kind_no")
    last_end = F.max(F.when(F.col("kind_no") < 3, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(F.col("kind_no") < 3, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    clear = (F.coalesce(last_end, F.lit(0)) <= F.col("start")) & (F.coalesce(next_start, F.col("end")) >= F.col("end"))
    kept = (ordered.withColumn("clear", clear).where("kind_no < 3 OR clear").groupBy("row")
            .agg(F.sort_array(F.collect_list(F.struct("start", "kind_no", "end"))).alias("spans")))
    empty = F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint>>")
    return scanned.select(id_col, "row").join(kept, "row", "left").select(id_col, F.coalesce("spans", empty).alias("spans"))


def spell(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind_no"]), s["start"], s["end"])), ",")
