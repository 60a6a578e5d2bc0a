"""Feature preparation for tabular classification.

Everything that is *fitted* (category levels, training means, standard
deviations) is fitted on training rows only and comes back to the driver as a
small model: a list of levels per column, a few numbers per feature. Applying
the model is then a plain projection over the rows (no join and no shuffle),
compiled into whole-stage code.

Synthetic oversampling (SMOTE, Chawla et al. 2002) finds each minority row's
nearest minority rows with the exact block search of ``vectors``, draws the
synthetic rows from hashed uniforms over ``spark.range`` and fetches their end
points with equi-joins, so no step holds the minority class in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minery.functions.ordering import with_position
from minery.functions.random import uniform
from minery.operators.vectors import block_neighbors


def normalized_level(col: str) -> Column:
    """A categorical value as compared: its text, trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col).cast("string")))


@dataclass(frozen=True)
class OneHotModel:
    """Sorted levels per categorical column, fitted on training rows."""

    columns: tuple[str, ...]
    levels: dict[str, tuple[str, ...]]

    def indicators(self) -> list[tuple[str, str, Column]]:
        """``(column, level, 0/1 expression)`` in column order, levels ascending.
        A null or a level unseen in training gives 0 everywhere."""
        out = []
        for col in self.columns:
            value = normalized_level(col)
            for level in self.levels[col]:
                out.append((col, level, F.when(value == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))))
        return out


def fit_one_hot(train: DataFrame, columns: Sequence[str]) -> OneHotModel:
    """Distinct non-null normalised values of each column among ``train`` rows.

    The distinct values are found with one unpivot and a distributed
    ``distinct``; only the level lists (bounded by the columns' cardinality)
    reach the driver.
    """
    stacked = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), normalized_level(c).alias("level")) for c in columns])).alias("s"))
    rows = stacked.select("s.column", "s.level").where(F.col("level").isNotNull()).distinct().collect()
    levels = {c: tuple(sorted(r["level"] for r in rows if r["column"] == c)) for c in columns}
    return OneHotModel(tuple(columns), levels)


def one_hot_long(df: DataFrame, model: OneHotModel, id_col: str) -> DataFrame:
    """``id, column, level, value``: one row per (row, column, level)."""
    entries = [F.struct(F.lit(c).alias("column"), F.lit(lv).alias("level"), e.alias("value"))
               for c, lv, e in model.indicators()]
    return df.select(id_col, F.explode(F.array(*entries)).alias("e")).select(
        id_col, "e.column", "e.level", "e.value")


@dataclass(frozen=True)
class FeatureModel:
    """Numeric columns with their training means, then one-hot indicators."""

    numeric: tuple[str, ...]
    means: tuple[float, ...]
    one_hot: OneHotModel

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={lv}" for c, lv, _ in self.one_hot.indicators()]

    def vector(self) -> Column:
        """``array<double>``: numeric columns (nulls as the training mean), then indicators."""
        parts = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(self.numeric, self.means)]
        parts += [e for _, _, e in self.one_hot.indicators()]
        return F.array(*parts)


def fit_features(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> FeatureModel:
    """Training means of the numeric columns and levels of the categorical ones."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in numeric]).first()
    means = tuple(float(row[c]) if row[c] is not None else 0.0 for c in numeric)
    return FeatureModel(tuple(numeric), means, fit_one_hot(train, categorical))


@dataclass(frozen=True)
class ScalerModel:
    """Per-position training mean and population standard deviation."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    def apply(self, features: Column) -> Column:
        """``(x - mean) / sd`` per position, 0 where the deviation is 0."""
        means = F.array(*[F.lit(m) for m in self.means])
        stds = F.array(*[F.lit(s) for s in self.stds])
        return F.transform(features, lambda x, i: F.when(stds[i] == 0, F.lit(0.0))
                           .otherwise((x - means[i]) / stds[i]))


def fit_scaler(train: DataFrame, features: str, width: int) -> ScalerModel:
    """One pass of ``avg`` and ``stddev_pop`` per position over training rows."""
    exprs = []
    for i in range(width):
        x = F.col(features)[i]
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*exprs).first()
    means = tuple(float(row[f"m{i}"] or 0.0) for i in range(width))
    stds = tuple(float(row[f"s{i}"] or 0.0) for i in range(width))
    # A constant column can come out a rounding error above zero; treat it as 0.
    stds = tuple(s if s > 1e-12 * max(1.0, abs(m)) else 0.0 for s, m in zip(stds, means))
    return ScalerModel(means, stds)


def smote(rows: DataFrame, id_col: str = "applicant_id", features: str = "features",
          label: str = "label", k: int = 5, seed: int = 42, tag: str = "smote",
          first_id: int | None = None) -> DataFrame:
    """All rows (``synthetic = false``) plus synthetic minority rows until the two
    labels have equal counts.

    Synthetic row j draws a minority row ``x`` uniformly, one of ``x``'s ``k``
    nearest minority rows ``y`` (Euclidean, self excluded) uniformly, and
    ``u`` in [0, 1), and is ``x + u * (y - x)``. Draws hash ``(seed, tag, j)``
    so they do not depend on partitioning. Synthetic ids start at ``first_id``
    (default: above the largest input id); pass it when other rows, such as a
    held-out fold, must not collide either. Returns ``id, features, label, synthetic``.
    """
    spark = rows.sparkSession
    base = rows.select(F.col(id_col).alias("_id"), F.col(features).alias("_x"), F.col(label).cast("int").alias("_y"))
    counts = {r["_y"]: r["n"] for r in base.groupBy("_y").agg(F.count(F.lit(1)).alias("n")).collect()}
    originals = base.select(F.col("_id").alias(id_col), F.col("_x").alias(features),
                            F.col("_y").alias(label), F.lit(False).alias("synthetic"))
    if len(counts) < 2 or len(set(counts.values())) == 1:
        return originals
    minority = min(counts, key=lambda c: (counts[c], c))
    n_min, need = counts[minority], max(counts.values()) - counts[minority]
    top_id = base.agg(F.max("_id")).first()[0] if first_id is None else first_id - 1
    minor = base.where(F.col("_y") == minority)
    numbered = with_position(minor.select("_id", "_x"), ["_id"], name="_pos")
    kk = min(k, n_min - 1)
    draws = spark.range(need).select(
        F.col("id").alias("_j"),
        F.floor(uniform(seed, "id", tag=f"{tag}:row") * F.lit(n_min)).cast("bigint").alias("_pos"),
        (F.floor(uniform(seed, "id", tag=f"{tag}:nbr") * F.lit(max(kk, 1))) + 1).cast("int").alias("rank"),
        uniform(seed, "id", tag=f"{tag}:gap").alias("_u"))
    picked = draws.join(numbered, "_pos")
    if kk >= 1:
        nbrs = block_neighbors(minor, "_id", "_x", kk).select(
            F.col("id").alias("_id"), "rank", F.col("neighbor_id").alias("_nid"))
        ends = minor.select(F.col("_id").alias("_nid"), F.col("_x").alias("_nx"))
        picked = picked.join(nbrs, ["_id", "rank"]).join(ends, "_nid")
        point = F.zip_with("_x", "_nx", lambda a, b: a + F.col("_u") * (b - a))
    else:
        point = F.col("_x")
    synthetic = picked.select((F.lit(top_id) + F.lit(1) + F.col("_j")).cast("bigint").alias(id_col),
                              point.alias(features), F.lit(minority).cast("int").alias(label),
                              F.lit(True).alias("synthetic"))
    return originals.unionByName(synthetic)


def kfold(rows: DataFrame, id_col: str, k: int, seed: int, by: Sequence[str] = (), tag: str = "fold") -> DataFrame:
    """``id, by..., fold``: folds 0..k-1 from positions in a seeded hash order.

    Positions are exact (range partitioning and per-partition counts, not a
    single-task window), so fold sizes within each ``by`` group differ by at
    most 1, and the hash makes the assignment independent of partitioning and
    unrelated to id order.
    """
    keyed = rows.select(id_col, *by).withColumn("_h", uniform(seed, id_col, tag=tag))
    placed = with_position(keyed, ["_h", id_col], by=by, name="_pos")
    return placed.select(id_col, *by, (F.col("_pos") % F.lit(k)).cast("int").alias("fold"))


def holdout(rows: DataFrame, id_col: str, test_share: float, seed: int, tag: str = "holdout") -> DataFrame:
    """``id, part``: the first ``round(test_share * n)`` rows of a seeded hash order
    are ``test``, the rest ``train``."""
    n = rows.count()
    n_test = int(round(test_share * n))
    keyed = rows.select(id_col).withColumn("_h", uniform(seed, id_col, tag=tag))
    placed = with_position(keyed, ["_h", id_col], name="_pos")
    return placed.select(id_col, F.when(F.col("_pos") < F.lit(n_test), F.lit("test"))
                         .otherwise(F.lit("train")).alias("part"))
