"""Basket analysis: item supports, frequent itemsets and association rules.

Data model: a basket table has one row per distinct ``(basket, item)`` pair.
Supports always divide by the number of baskets *before* any pruning, so a
pruned basket still counts in the denominator.

Scale notes
-----------
* Support counting is a ``groupBy`` with map-side partial aggregation, so a hot
  item (one product on a tenth of all lines) is combined before the shuffle.
* An item is frequent only if it is in at least ``min_support * N`` baskets, so
  there are at most ``mean basket size / min_support`` frequent items, however
  many lines there are. That bound is what makes broadcasting the frequent-item
  table safe.
* Pairs and triples are enumerated inside each basket by chained ``posexplode`` (a
  streaming generator feeding a partial aggregate); triples only from frequent pairs.
  Larger sets are candidates whose subsets are all frequent (Apriori), counted by
  intersecting bitmaps of baskets: the combinations of four or more items in a huge
  basket would be too many to spell out.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minery.operators.bitmaps import basket_bitmaps, count_sets
from minery.operators.sampling import frequent_counts
from minery.session import cut_lineage

ENUMERATED_SIZE = 3  # sets up to this size are counted by listing each basket's combinations
SENT_SETS = 2_000_000  # up to this many sets are sent to every task that filters combinations


def distinct_baskets(lines: DataFrame, basket_col: str = "order_id", item_col: str = "product_id",
                     basket: str = "basket", item: str = "item") -> DataFrame:
    """One row per distinct (basket, item): an item repeated in a basket counts once."""
    return (lines.select(F.col(basket_col).alias(basket), F.col(item_col).alias(item))
            .where(F.col(item).isNotNull())
            .dropDuplicates([basket, item]))


def count_baskets(lines: DataFrame, basket_col: str = "order_id") -> int:
    """Exact number of distinct baskets (a scalar aggregate)."""
    return int(lines.agg(F.count_distinct(basket_col)).first()[0])


def item_support(baskets: DataFrame, n_baskets: int, item: str = "item",
                 orders: str = "orders", support: str = "support", eps: float | None = None) -> DataFrame:
    """Baskets holding each item and its share of all ``n_baskets`` baskets.

    With ``eps``, shares come from a summary and are at most ``eps`` too low.
    """
    if eps is None:
        counted = baskets.groupBy(item).agg(F.count(F.lit(1)).alias(orders))
    else:
        counted = frequent_counts(baskets, [item], baskets.count(), eps * n_baskets, orders)
    return (counted
            .withColumn(support, F.col(orders) / F.lit(float(n_baskets))))


def support_histogram(supports: DataFrame, bins: int = 100, support: str = "support") -> DataFrame:
    """Equal-width histogram of supports between their minimum and maximum.

    ``bin = floor((s - lo) / width)`` capped at ``bins - 1`` so the last bin is
    closed; when all supports are equal every value lands in bin 0. Empty bins
    are listed with a count of 0.
    """
    spark = supports.sparkSession
    stats = supports.agg(F.min(support).alias("lo"), F.max(support).alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return (all_bins.withColumn("lower", F.lit(None).cast("double"))
                .withColumn("upper", F.lit(None).cast("double"))
                .withColumn("products", F.lit(0).cast("bigint")))
    width = (hi - lo) / bins
    if width > 0:
        raw = F.floor((F.col(support) - F.lit(lo)) / F.lit(width)).cast("int")
        bin_expr = F.least(raw, F.lit(bins - 1))
    else:
        bin_expr = F.lit(0)
    counts = supports.groupBy(bin_expr.alias("bin")).agg(F.count(F.lit(1)).alias("products"))
    lower = F.lit(lo) + F.col("bin").cast("double") * F.lit(width)
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"),
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products")))


def frequent_items(baskets: DataFrame, n_baskets: int, min_support: float,
                   item: str = "item", eps: float | None = None) -> DataFrame:
    """Items whose support reaches ``min_support``; at most ``mean basket size / min_support`` rows."""
    sup = item_support(baskets, n_baskets, item=item, eps=eps)
    return sup.where(F.col("support") >= F.lit(min_support))


def prune_rare_items(baskets: DataFrame, n_baskets: int, min_support: float,
                     item: str = "item") -> DataFrame:
    """Keep basket rows whose item is frequent (a semi-join on a bounded table)."""
    frequent = frequent_items(baskets, n_baskets, min_support, item=item).select(item)
    return baskets.join(F.broadcast(frequent), item, "left_semi")


def prune_small_baskets(baskets: DataFrame, min_length: int, basket: str = "basket") -> DataFrame:
    """Keep rows of baskets that still hold at least ``min_length`` distinct items."""
    big = (baskets.groupBy(basket).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") >= min_length).select(basket))
    return baskets.join(big, basket, "left_semi")


def _lookup(sets: DataFrame) -> DataFrame:
    """``sets`` as the filter side of a semi-join.

    Combinations far outnumber the sets that they are looked up in. Unless there are
    too many sets, these go to the combinations, which then needn't be shuffled
    before they are counted.
    """
    return F.broadcast(sets) if sets.limit(SENT_SETS + 1).count() <= SENT_SETS else sets


def _combinations(arrays: DataFrame, size: int, prefix_filter: DataFrame | None,
                  items: str = "items") -> DataFrame:
    """All ``size``-subsets of each sorted ``items`` array as columns ``i1..i{size}``.

    When ``prefix_filter`` (columns ``i1..i{size-1}``) is given, prefixes not in it
    are dropped before they are extended, which keeps enumeration near the
    number of surviving candidates.
    """
    n = F.size(items)
    df = arrays.select(items, F.posexplode(items).alias("_p1", "i1"))
    for level in range(2, size + 1):
        prev = f"_p{level - 1}"
        start = F.col(prev) + F.lit(2)
        rest = F.slice(F.col(items), start, n)
        df = df.select(items, *[f"i{j}" for j in range(1, level)],
                       F.posexplode(rest).alias("_off", f"i{level}"),
                       F.col(prev))
        df = df.withColumn(f"_p{level}", F.col(prev) + F.col("_off") + F.lit(1)).drop("_off", prev)
        if level == size - 1 and prefix_filter is not None:
            df = df.join(prefix_filter, [f"i{j}" for j in range(1, level + 1)], "left_semi")
    return df.select(*[f"i{j}" for j in range(1, size + 1)])


def _apriori_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Candidate ``size``-sets whose every ``(size - 1)``-subset is frequent."""
    k = size - 1
    left = frequent.select(*[F.col(f"i{j}").alias(f"a{j}") for j in range(1, k + 1)])
    right = frequent.select(*[F.col(f"i{j}").alias(f"b{j}") for j in range(1, k + 1)])
    cond = [F.col(f"a{j}") == F.col(f"b{j}") for j in range(1, k)] + [F.col(f"a{k}") < F.col(f"b{k}")]
    joined = left.join(right, cond)
    cand = joined.select(*[F.col(f"a{j}").alias(f"i{j}") for j in range(1, k + 1)],
                         F.col(f"b{k}").alias(f"i{size}"))
    # Check the subsets that drop one of the first k - 1 items.
    for drop in range(1, k):
        keep = [j for j in range(1, size + 1) if j != drop]
        sub = frequent.select(*[F.col(f"i{j}").alias(f"_s{j}") for j in range(1, k + 1)])
        cond = [F.col(f"i{pos}") == F.col(f"_s{idx}") for idx, pos in enumerate(keep, 1)]
        cand = cand.join(sub, cond, "left_semi")
    return cand


def frequent_itemsets(baskets: DataFrame, n_baskets: int, min_support: float,
                      max_length: int = 3, min_size: int = 1,
                      basket: str = "basket", item: str = "item", eps: float | None = None) -> DataFrame:
    """Itemsets of ``min_size..max_length`` distinct items with support >= ``min_support``.

    Returns ``items array`` (ascending), ``size int``, ``orders bigint``,
    ``support double``. The denominator is ``n_baskets``, counted before pruning.
    With ``eps``, supports come from summaries and are at most ``eps`` too low.
    """
    n = float(n_baskets)
    level1 = frequent_items(baskets, n_baskets, min_support, item=item, eps=eps)
    results = []
    if min_size <= 1:
        results.append(level1.select(F.array(F.col(item)).alias("items"), F.lit(1).alias("size"),
                                     F.col("orders"), F.col("support")))
    if max_length >= 2:
        pruned = baskets.join(F.broadcast(level1.select(item)), item, "left_semi")
        arrays = (pruned.groupBy(basket).agg(F.array_sort(F.collect_list(item)).alias("items"))
                  .where(F.size("items") >= 2))
        arrays = cut_lineage(arrays)
        previous = bitmaps = None
        for size in range(2, max_length + 1):
            cols = [f"i{j}" for j in range(1, size + 1)]
            candidates = None if previous is None else _apriori_candidates(previous, size)
            if eps is None and size > ENUMERATED_SIZE:
                if bitmaps is None:
                    bitmaps = cut_lineage(basket_bitmaps(arrays.where(F.size("items") > ENUMERATED_SIZE)))
                orders = count_sets(bitmaps, candidates)
            else:
                combos = _combinations(arrays, size, None if previous is None else _lookup(previous))
                if candidates is not None:
                    combos = combos.join(_lookup(cut_lineage(candidates)), cols, "left_semi")
                if eps is None:
                    orders = combos.groupBy(*cols).agg(F.count(F.lit(1)).alias("orders"))
                else:
                    # All combinations of a basket's items, of which pruning leaves fewer.
                    ways = reduce(mul, [(F.size("items") - j) / (j + 1) for j in range(size)])
                    orders = frequent_counts(combos, cols, arrays.agg(F.sum(ways)).first()[0] or 0, eps * n)
            counted = cut_lineage(orders
                                  .withColumn("support", F.col("orders") / F.lit(n))
                                  .where(F.col("support") >= F.lit(min_support)))
            if size >= min_size:
                results.append(counted.select(F.array(*cols).alias("items"), F.lit(size).alias("size"),
                                              "orders", "support"))
            previous = counted.select(*cols)
            if size < max_length and counted.isEmpty():
                break
    out = results[0]
    for part in results[1:]:
        out = out.unionByName(part)
    return out.select("items", F.col("size").cast("int").alias("size"),
                      F.col("orders").cast("bigint").alias("orders"), "support")


def largest_sets(itemsets: DataFrame, min_size: int = 2) -> DataFrame:
    """Frequent sets of at least ``min_size`` items that are no part of a larger one, with ``lift``.

    ``lift`` is the set's support over the product of its items' supports. Every subset
    of a frequent set is frequent, so it is enough to look one size up.
    """
    one_less = (itemsets.where(F.col("size") > min_size)
                .select("items", F.explode("items").alias("_out"))
                .select(F.array_remove("items", F.col("_out")).alias("items")).distinct())
    single = itemsets.where("size = 1").select(F.col("items")[0].alias("_item"), F.col("support").alias("_single"))
    kept = itemsets.where(F.col("size") >= min_size).join(one_less, "items", "left_anti")
    chance = (kept.select("items", F.explode("items").alias("_item")).join(single, "_item")
              .groupBy("items").agg(F.exp(F.sum(F.log("_single"))).alias("_chance")))
    return kept.join(chance, "items").select("items", "size", "orders", "support", (F.col("support") / F.col("_chance")).alias("lift"))


def _side(items: Column, mask: Column, in_mask: bool) -> Column:
    """Items whose position bit is set (or clear) in ``mask``."""
    def picked(x: Column, i: Column) -> Column:
        return mask.bitwiseAND(F.pow(F.lit(2), i).cast("bigint")) != F.lit(0)
    if in_mask:
        return F.filter(items, picked)
    return F.filter(items, lambda x, i: ~picked(x, i))


def rule_candidates(itemsets: DataFrame, min_length: int = 2) -> DataFrame:
    """Every split of each itemset of size >= ``min_length`` (and >= 2) into two
    non-empty sides: ``2^n - 2`` rules per set, multi-item consequents included."""
    sets = itemsets.where(F.col("size") >= F.lit(max(2, min_length)))
    masks = F.sequence(F.lit(1).cast("bigint"), F.expr("shiftleft(1L, size) - 2L"))
    exploded = sets.select("items", "support", F.explode(masks).alias("_mask"))
    return exploded.select(
        "items", "support",
        _side(F.col("items"), F.col("_mask"), True).alias("antecedent"),
        _side(F.col("items"), F.col("_mask"), False).alias("consequent"))


def rule_metrics(itemsets: DataFrame, min_length: int = 2) -> DataFrame:
    """Attach side supports, ``confidence = s(AB) / s(A)`` and ``lift = confidence / s(B)``.

    Both sides of a rule from a frequent set are frequent, so the lookups are
    inner equi-joins on the sorted item arrays.
    """
    sups = itemsets.select("items", "support")
    cands = rule_candidates(itemsets, min_length)
    ante = sups.select(F.col("items").alias("antecedent"), F.col("support").alias("antecedent_support"))
    cons = sups.select(F.col("items").alias("consequent"), F.col("support").alias("consequent_support"))
    rules = cands.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("support") / F.col("antecedent_support")
    return rules.select(
        "antecedent", "consequent", "antecedent_support", "consequent_support", "support",
        confidence.alias("confidence"),
        (confidence / F.col("consequent_support")).alias("lift"))


def filter_rules(rules: DataFrame, min_confidence: float = 0.2, min_lift: float = 1.0) -> DataFrame:
    """Inclusive confidence and lift thresholds."""
    return rules.where((F.col("confidence") >= F.lit(min_confidence)) & (F.col("lift") >= F.lit(min_lift)))


def name_sides(rules: DataFrame, names: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Names for both rule sides, in id order; an unknown id gives NULL.

    Rule ids are exploded with their positions, looked up with an equi-join
    (only ids that occur in rules take part) and gathered back per rule.
    """
    key = ["antecedent", "consequent"]
    sides = (rules.select(*key, F.lit(0).alias("_side"), F.posexplode("antecedent").alias("_pos", "item"))
             .unionByName(rules.select(*key, F.lit(1).alias("_side"),
                                       F.posexplode("consequent").alias("_pos", "item"))))
    used = sides.select("item").distinct()
    lookup = (names.select(F.col(id_col).alias("item"), F.col(name_col).cast("string").alias("_name"))
              .join(used, "item", "left_semi").dropDuplicates(["item"]))
    named = sides.join(lookup, "item", "left")

    def gather(side: int) -> Column:
        entry = F.when(F.col("_side") == side, F.struct("_pos", "_name"))
        return F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_name"])

    gathered = named.groupBy(*key).agg(gather(0).alias("antecedent_names"),
                                       gather(1).alias("consequent_names"))
    return rules.join(gathered, key, "left")


def suggest_items(baskets: DataFrame, rules: DataFrame, n: int = 5) -> DataFrame:
    """``basket, rank, item, confidence, lift``: what the rules suggest to add to each basket.

    A rule with one item on its right side applies to a basket that holds its whole
    left side but not that item. An item takes the values of its rule with the
    highest lift. Only items that occur in rules are gathered per basket, so a huge
    basket stays small, and everything after that keeps the baskets' partitioning.
    """
    single = rules.where(F.size("consequent") == 1).select(
        F.col("antecedent")[0].alias("_first"), "antecedent", F.col("consequent")[0].alias("item"), "confidence", "lift")
    used = single.select(F.explode(F.array_append("antecedent", F.col("item"))).alias("item")).distinct()
    held = baskets.join(used, "item", "left_semi").groupBy("basket").agg(F.collect_set("item").alias("_held"))
    applied = (held.withColumn("_first", F.explode("_held")).join(single, "_first")
               .where((F.size(F.array_except("antecedent", "_held")) == 0) & ~F.array_contains("_held", F.col("item"))))
    value = F.struct(F.round("lift", 9).alias("l"), F.round("confidence", 9).alias("c"), "lift", "confidence")
    best = applied.groupBy("basket", "item").agg(F.max(value).alias("_best"))
    order = Window.partitionBy("basket").orderBy(F.col("_best.l").desc(), F.col("_best.c").desc(), "item")
    return (best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= n)
            .select("basket", "rank", "item", "_best.confidence", "_best.lift"))


def sort_rules(rules: DataFrame) -> DataFrame:
    """Lift descending, then antecedent, then consequent (arrays element-wise)."""
    return rules.orderBy(F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc())


def top_rules(rules: DataFrame, n: int = 11) -> DataFrame:
    """The ``n`` rules of highest lift, numbered 1..n after the cut.

    ``orderBy().limit()`` plans as a per-partition top-n merged once, so only
    ``n`` rows per partition move.
    """
    top = sort_rules(rules).limit(n)
    order = Window.orderBy(F.col("lift").desc(), F.col("antecedent").asc(), F.col("consequent").asc())
    return top.withColumn("position", F.row_number().over(order).cast("int"))


def rule_graph(top: DataFrame, weight: int = 2) -> DataFrame:
    """Edges itemset -> rule -> itemset for numbered rules (``position``).

    Rule ``p`` is node ``'R' + (p - 1)``; an itemset node is its ids joined by
    ',' so equal itemsets share a node.
    """
    rule_node = F.concat(F.lit("R"), (F.col("position") - 1).cast("string"))
    ante = F.array_join(F.transform("antecedent", lambda x: x.cast("string")), ",")
    cons = F.array_join(F.transform("consequent", lambda x: x.cast("string")), ",")
    into = top.select(ante.alias("src"), rule_node.alias("dst"),
                      F.lit("itemset").alias("src_kind"), F.lit("rule").alias("dst_kind"))
    out = top.select(rule_node.alias("src"), cons.alias("dst"),
                     F.lit("rule").alias("src_kind"), F.lit("itemset").alias("dst_kind"))
    return (into.unionByName(out).dropDuplicates(["src", "dst"])
            .withColumn("weight", F.lit(weight).cast("int")))


def association_rules(baskets: DataFrame, n_baskets: int, min_support: float = 0.002,
                      min_length: int = 2, max_length: int = 3, min_confidence: float = 0.2,
                      min_lift: float = 1.0, names: DataFrame | None = None,
                      id_col: str = "product_id", name_col: str = "product_name") -> DataFrame:
    """Rules from a distinct basket table, optionally named, sorted by lift.

    ``min_length`` limits which itemsets become rules; supports are still
    counted over all baskets, so confidences are not inflated.
    """
    # Frequent itemsets and rules are bounded by the support threshold, and both
    # are read several times below (rule sides, support lookups, naming), so
    # they are written once to the checkpoint folder rather than re-derived
    # from the order lines each time.
    sets = cut_lineage(frequent_itemsets(baskets, n_baskets, min_support, max_length=max_length))
    rules = cut_lineage(filter_rules(rule_metrics(sets, min_length), min_confidence, min_lift))
    if names is not None:
        rules = name_sides(rules, names, id_col, name_col)
    return rules
