"""Basket-analysis jobs over ``basket_lines`` and ``products``.

Each job takes a session and the folder holding the tables and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minery.operators import baskets as bk
from minery.operators.sampling import frequent_counts
from minery.session import cut_lineage, scratch_path
from minery.sources.tables import read_table
from minery.sources.writers import write_table

MIN_SUPPORT = 0.002
MIN_LENGTH = 2
MAX_LENGTH = 3
MIN_CONFIDENCE = 0.2
MIN_LIFT = 1.0
TOP_RULES = 11


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def _baskets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    lines = _lines(spark, data_dir)
    return bk.distinct_baskets(lines), bk.count_baskets(lines)


def enrich_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product's name, aisle and department (left join)."""
    lines = _lines(spark, data_dir)
    products = read_table(spark, data_dir, "products").select(
        "product_id", "product_name", "aisle_id", "aisle", "department_id", "department")
    return lines.join(products, "product_id", "left").select(
        "order_id", "product_id", "add_to_cart_order", "reordered", "product_name",
        "aisle_id", "aisle", "department_id", "department")


def product_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders holding each product; repeated lines count once."""
    baskets, n = _baskets(spark, data_dir)
    return bk.item_support(baskets, n).select(
        F.col("item").alias("product_id"), "orders", "support")


def product_support_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product supports in 100 equal-width bins between their minimum and maximum."""
    baskets, n = _baskets(spark, data_dir)
    return bk.support_histogram(bk.item_support(baskets, n), bins=100)


def prune_rare_products(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Distinct (order, product) pairs whose product reaches ``min_support``."""
    baskets, n = _baskets(spark, data_dir)
    return bk.prune_rare_items(baskets, n, min_support).select(
        F.col("basket").alias("order_id"), F.col("item").alias("product_id"))


def prune_small_baskets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                        min_length: int = MIN_LENGTH) -> DataFrame:
    """Pairs of frequent products in orders that keep at least ``min_length`` of them."""
    baskets, n = _baskets(spark, data_dir)
    pruned = bk.prune_small_baskets(bk.prune_rare_items(baskets, n, min_support), min_length)
    return pruned.select(F.col("basket").alias("order_id"), F.col("item").alias("product_id"))


def frequent_product_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                              max_length: int = MAX_LENGTH) -> DataFrame:
    """Sets of 1..``max_length`` products found together in >= ``min_support`` of orders."""
    baskets, n = _baskets(spark, data_dir)
    return bk.frequent_itemsets(baskets, n, min_support, max_length=max_length)


def product_bundles(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT, max_length: int = 5) -> DataFrame:
    """``items, names, size, orders, support, lift``: products often bought together, without the parts of larger groups."""
    baskets, n = _baskets(spark, data_dir)
    bundles = cut_lineage(bk.largest_sets(cut_lineage(bk.frequent_itemsets(baskets, n, min_support, max_length=max_length))))
    names = read_table(spark, data_dir, "products").select(F.col("product_id").alias("item"), "product_name")
    named = (bundles.select("items", F.posexplode("items").alias("_at", "item")).join(names, "item", "left")
             .groupBy("items").agg(F.transform(F.array_sort(F.collect_list(F.struct("_at", "product_name"))),
                                               lambda e: e["product_name"]).alias("names")))
    return bundles.join(named, "items").select("items", "names", "size", "orders", "support", "lift")


def association_rule_metrics(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                             max_length: int = MAX_LENGTH) -> DataFrame:
    """Every split of every frequent 2..3-product set, with confidence and lift, unfiltered."""
    baskets, n = _baskets(spark, data_dir)
    sets = bk.frequent_itemsets(baskets, n, min_support, max_length=max_length)
    return bk.rule_metrics(sets).select("antecedent", "consequent", "support", "confidence", "lift")


def _named_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets, n = _baskets(spark, data_dir)
    products = read_table(spark, data_dir, "products")
    return bk.association_rules(baskets, n, MIN_SUPPORT, MIN_LENGTH, MAX_LENGTH, MIN_CONFIDENCE,
                                MIN_LIFT, names=products)


def basket_association_rules(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Named product rules with supports, confidence and lift, sorted by lift.

    The rule table is also written as parquet to ``output``, by default a new
    folder beside the checkpoints.
    """
    rules = bk.sort_rules(_named_rules(spark, data_dir)).select(
        "antecedent", "consequent", "antecedent_names", "consequent_names", "antecedent_support",
        "consequent_support", "support", "confidence", "lift")
    path = output or scratch_path(spark, "rules")
    write_table(rules, path)
    return bk.sort_rules(spark.read.parquet(path))


def top_rules_by_lift(spark: SparkSession, data_dir: str, n: int = TOP_RULES) -> DataFrame:
    """The ``n`` highest-lift rules, numbered from 1."""
    top = bk.top_rules(_named_rules(spark, data_dir), n)
    return top.select("position", "antecedent_names", "consequent_names", "support", "confidence",
                      "lift", "antecedent", "consequent")


def rule_graph(spark: SparkSession, data_dir: str, n: int = TOP_RULES) -> DataFrame:
    """Edge table itemset -> rule -> itemset of the top rules, for drawing."""
    return bk.rule_graph(bk.top_rules(_named_rules(spark, data_dir), n)).select(
        "src", "dst", "src_kind", "dst_kind", "weight")


def basket_product_suggestions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """``order_id, rank, product_id, product_name, confidence, lift``: up to ``n`` products to add to each order.

    They come from the association rules that the order's products trigger; an
    order without such a rule has no row.
    """
    baskets, total = _baskets(spark, data_dir)
    rules = bk.association_rules(baskets, total, MIN_SUPPORT, MIN_LENGTH, MAX_LENGTH, MIN_CONFIDENCE, MIN_LIFT)
    names = read_table(spark, data_dir, "products").groupBy("product_id").agg(F.min("product_name").alias("product_name"))
    found = bk.suggest_items(baskets, rules, n).withColumnsRenamed({"basket": "order_id", "item": "product_id"})
    return found.join(names, "product_id", "left").select("order_id", "rank", "product_id", "product_name", "confidence", "lift")


def aisle_association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                            max_length: int = MAX_LENGTH, min_confidence: float = MIN_CONFIDENCE,
                            min_lift: float = MIN_LIFT) -> DataFrame:
    """Rules between aisles: lines mapped to their product's aisle, unknown products dropped.

    The denominator is every order in ``basket_lines``, including orders whose
    products are all unknown.
    """
    return _level_rules(spark, data_dir, "aisle", min_support, max_length, min_confidence, min_lift)


def basket_department_rules(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                            max_length: int = MAX_LENGTH, min_confidence: float = MIN_CONFIDENCE,
                            min_lift: float = MIN_LIFT) -> DataFrame:
    """Rules between departments, the coarsest level of the product hierarchy; otherwise as for aisles."""
    return _level_rules(spark, data_dir, "department", min_support, max_length, min_confidence, min_lift)


def _level_rules(spark: SparkSession, data_dir: str, level: str, min_support: float, max_length: int,
                 min_confidence: float, min_lift: float) -> DataFrame:
    """Rules between the values of ``<level>_id``; an id with several names gets the first of them."""
    lines, key = _lines(spark, data_dir), f"{level}_id"
    n = bk.count_baskets(lines)
    products = read_table(spark, data_dir, "products")
    baskets = bk.distinct_baskets(lines.join(products.select("product_id", key), "product_id"), "order_id", key)
    names = products.groupBy(key).agg(F.min(level).alias(level))
    rules = bk.association_rules(baskets, n, min_support, MIN_LENGTH, max_length, min_confidence,
                                 min_lift, names=names, id_col=key, name_col=level)
    return bk.sort_rules(rules).select(
        F.col("antecedent").cast("array<int>").alias("antecedent"),
        F.col("consequent").cast("array<int>").alias("consequent"),
        "antecedent_names", "consequent_names", "support", "confidence", "lift")


def approx_product_support(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                           eps: float = 0.0005) -> DataFrame:
    """Estimated support of products at or above ``min_support``, never too high and at most ``eps`` too low.

    Every order is read; the counts come from mergeable summaries whose size follows from ``eps``.
    """
    baskets, n = _baskets(spark, data_dir)
    counts = frequent_counts(baskets, ["item"], _lines(spark, data_dir).count(), eps * n)
    support = F.col("orders") / F.lit(float(n))
    return counts.select(F.col("item").alias("product_id"), support.alias("support")).where(F.col("support") >= F.lit(min_support))


def approx_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                             max_length: int = MAX_LENGTH, eps: float = 0.0005) -> DataFrame:
    """Frequent product pairs and triples with estimated supports, never too high and at most ``eps`` too low."""
    baskets, n = _baskets(spark, data_dir)
    sets = bk.frequent_itemsets(baskets, n, min_support, max_length=max_length, min_size=2, eps=eps)
    return sets.select("items", "size", "support")


# DuckDB statements of the same results, over views named after the tables.

_SETS_SQL = """
b AS (SELECT DISTINCT order_id, product_id FROM basket_lines WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM basket_lines),
s1 AS (SELECT product_id AS i1, count(*) AS c FROM b GROUP BY 1),
f1 AS (SELECT s1.* FROM s1, n WHERE c / n.n >= {ms}),
bf AS (SELECT b.* FROM b JOIN f1 ON b.product_id = f1.i1),
s2 AS (SELECT x.product_id AS i1, y.product_id AS i2, count(*) AS c
       FROM bf x JOIN bf y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2),
f2 AS (SELECT s2.* FROM s2, n WHERE c / n.n >= {ms}),
s3 AS (SELECT x.product_id AS i1, y.product_id AS i2, z.product_id AS i3, count(*) AS c
       FROM bf x JOIN bf y ON x.order_id = y.order_id AND x.product_id < y.product_id
       JOIN bf z ON z.order_id = x.order_id AND y.product_id < z.product_id GROUP BY 1, 2, 3),
f3 AS (SELECT s3.* FROM s3, n WHERE c / n.n >= {ms}),
sets AS (
  SELECT [i1] AS items, 1 AS size, c AS orders, c / n.n AS support FROM f1, n
  UNION ALL SELECT [i1, i2], 2, c, c / n.n FROM f2, n
  UNION ALL SELECT [i1, i2, i3], 3, c, c / n.n FROM f3, n),
splits AS (
  SELECT [i1] AS a, [i2] AS b, c FROM f2 UNION ALL SELECT [i2], [i1], c FROM f2
  UNION ALL SELECT [i1], [i2, i3], c FROM f3 UNION ALL SELECT [i2], [i1, i3], c FROM f3
  UNION ALL SELECT [i3], [i1, i2], c FROM f3 UNION ALL SELECT [i1, i2], [i3], c FROM f3
  UNION ALL SELECT [i1, i3], [i2], c FROM f3 UNION ALL SELECT [i2, i3], [i1], c FROM f3),
rules AS (
  SELECT s.a AS antecedent, s.b AS consequent, sa.support AS antecedent_support,
         sb.support AS consequent_support, s.c / n.n AS support,
         (s.c / n.n) / sa.support AS confidence, ((s.c / n.n) / sa.support) / sb.support AS lift
  FROM splits s JOIN sets sa ON sa.items = s.a JOIN sets sb ON sb.items = s.b, n)
"""

PRODUCT_SUPPORT_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM basket_lines)
SELECT product_id, count(*) AS orders, count(*) / n.n AS support FROM b, n GROUP BY product_id, n.n
"""

ENRICH_BASKET_LINES_SQL = """
SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, p.product_name, p.aisle_id,
       p.aisle, p.department_id, p.department
FROM basket_lines l LEFT JOIN products p ON l.product_id = p.product_id
"""

PRODUCT_SUPPORT_HISTOGRAM_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM basket_lines),
s AS (SELECT product_id, count(*) / n.n AS support FROM b, n GROUP BY product_id, n.n),
st AS (SELECT min(support) AS lo, max(support) AS hi, (max(support) - min(support)) / 100 AS w FROM s),
binned AS (SELECT CASE WHEN st.w = 0 THEN 0 ELSE least(floor((support - st.lo) / st.w), 99) END AS bin
           FROM s, st),
c AS (SELECT bin, count(*) AS products FROM binned GROUP BY bin)
SELECT r.range::INT AS bin, st.lo + r.range * st.w AS lower, st.lo + r.range * st.w + st.w AS upper,
       coalesce(c.products, 0)::BIGINT AS products
FROM range(100) r CROSS JOIN st LEFT JOIN c ON c.bin = r.range
"""

PRUNE_RARE_PRODUCTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM basket_lines),
f AS (SELECT product_id FROM b, n GROUP BY product_id, n.n HAVING count(*) / n.n >= 0.002)
SELECT order_id, product_id FROM b WHERE product_id IN (SELECT product_id FROM f)
"""

PRUNE_SMALL_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM basket_lines),
n AS (SELECT count(DISTINCT order_id)::DOUBLE AS n FROM basket_lines),
f AS (SELECT product_id FROM b, n GROUP BY product_id, n.n HAVING count(*) / n.n >= 0.002),
p AS (SELECT order_id, product_id FROM b WHERE product_id IN (SELECT product_id FROM f))
SELECT order_id, product_id FROM p
WHERE order_id IN (SELECT order_id FROM p GROUP BY order_id HAVING count(*) >= 2)
"""

FREQUENT_PRODUCT_ITEMSETS_SQL = ("WITH " + _SETS_SQL.format(ms=MIN_SUPPORT)
                                 + "SELECT items, size, orders, support FROM sets")

ASSOCIATION_RULE_METRICS_SQL = ("WITH " + _SETS_SQL.format(ms=MIN_SUPPORT)
                                + "SELECT antecedent, consequent, support, confidence, lift FROM rules")

BASKET_ASSOCIATION_RULES_SQL = ("WITH " + _SETS_SQL.format(ms=MIN_SUPPORT) + """,
kept AS (SELECT * FROM rules WHERE confidence >= 0.2 AND lift >= 1.0),
m AS (SELECT map(list(product_id), list(product_name)) AS m FROM products)
SELECT antecedent, consequent,
       list_transform(antecedent, lambda x: map_extract_value(m.m, x)) AS antecedent_names,
       list_transform(consequent, lambda x: map_extract_value(m.m, x)) AS consequent_names,
       antecedent_support, consequent_support, support, confidence, lift
FROM kept, m ORDER BY lift DESC, antecedent, consequent
""")

TOP_RULES_BY_LIFT_SQL = ("WITH " + _SETS_SQL.format(ms=MIN_SUPPORT) + """,
kept AS (SELECT * FROM rules WHERE confidence >= 0.2 AND lift >= 1.0
         ORDER BY lift DESC, antecedent, consequent LIMIT 11),
m AS (SELECT map(list(product_id), list(product_name)) AS m FROM products)
SELECT row_number() OVER (ORDER BY lift DESC, antecedent, consequent)::INT AS position,
       list_transform(antecedent, lambda x: map_extract_value(m.m, x)) AS antecedent_names,
       list_transform(consequent, lambda x: map_extract_value(m.m, x)) AS consequent_names,
       support, confidence, lift, antecedent, consequent
FROM kept, m
""")

BASKET_PRODUCT_SUGGESTIONS_SQL = ("WITH " + _SETS_SQL.format(ms=MIN_SUPPORT) + """,
held AS (SELECT order_id, list(product_id) AS items FROM b GROUP BY order_id),
kept AS (SELECT * FROM rules WHERE confidence >= 0.2 AND lift >= 1.0 AND len(consequent) = 1),
applied AS (
  SELECT order_id, consequent[1] AS product_id, confidence, lift,
         row_number() OVER (PARTITION BY order_id, consequent[1]
                            ORDER BY round(lift, 9) DESC, round(confidence, 9) DESC) AS choice
  FROM held JOIN kept ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent[1])),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id
                               ORDER BY round(lift, 9) DESC, round(confidence, 9) DESC, product_id)::INT AS rank
  FROM applied WHERE choice = 1)
SELECT r.order_id, r.rank, r.product_id, p.product_name, r.confidence, r.lift
FROM ranked r LEFT JOIN products p ON p.product_id = r.product_id WHERE r.rank <= 5
""")

RULE_GRAPH_SQL = ("WITH " + _SETS_SQL.format(ms=MIN_SUPPORT) + """,
kept AS (SELECT *, row_number() OVER (ORDER BY lift DESC, antecedent, consequent) AS position
         FROM rules WHERE confidence >= 0.2 AND lift >= 1.0),
top AS (SELECT * FROM kept WHERE position <= 11),
e AS (
  SELECT array_to_string(antecedent, ',') AS src, 'R' || (position - 1) AS dst,
         'itemset' AS src_kind, 'rule' AS dst_kind FROM top
  UNION
  SELECT 'R' || (position - 1), array_to_string(consequent, ','), 'rule', 'itemset' FROM top)
SELECT src, dst, src_kind, dst_kind, 2 AS weight FROM e
""")
