"""Credit-scoring jobs over ``applicants``.

Rows are validated first: ``split`` must be ``train`` or ``test``, a training
row must carry a 0/1 ``credit`` and a test row none. Invalid rows are kept
apart (quarantined) and every later job reads the valid ones. Encodings are
fitted on training rows only and applied to both parts, so test rows never
influence the features. Oversampling (SMOTE) only ever touches the rows a
model is fitted on, never the rows it is scored on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from minery.operators import classify as cl
from minery.operators import features as ft
from minery.operators.trees import fit_binning
from minery.session import compact, cut_lineage, scratch_path
from minery.sources.tables import read_table
from minery.sources.writers import write_predictions, write_table

NUMERIC = ("f1", "f2", "f5", "f6")
CATEGORICAL = ("f3", "f4", "f7", "f8", "f9", "f10", "f11")
COLUMNS = ("applicant_id", "split", "f1", "f2", "f3", "f4", "f5", "f6", "f7", "f8", "f9", "f10", "f11", "credit")
SEED = 42
FOLDS = 10
TREES = 200
BOOST_ROUNDS = 200
SEARCH_SETTINGS = 20
HOLDOUT_TEST_SHARE = 0.25
GRID_TREES = (200, 500)
GRID_FEATURES = ("all", "sqrt", "log2")
GRID_DEPTHS = (4, 5, 6, 7, 8)
GRID_IMPURITIES = ("gini", "entropy")

# DuckDB statements of the same results, over views named after the tables.
VALID_APPLICANT_SQL = """coalesce((split = 'train' AND credit IN (0, 1))
    OR (split = 'test' AND credit IS NULL), false)"""

READ_CREDIT_APPLICATIONS_SQL = f"""
SELECT applicant_id, split, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, credit,
       {VALID_APPLICANT_SQL} AS is_valid
FROM applicants
"""

CREDIT_ONE_HOT_SQL = f"""
WITH long AS (
  SELECT applicant_id, split, col AS "column", lower(trim(CAST(val AS VARCHAR))) AS v
  FROM (SELECT applicant_id, split, CAST(f3 AS VARCHAR) AS f3, f4, f7, f8, f9, f10, f11 FROM applicants)
  UNPIVOT INCLUDE NULLS (val FOR col IN (f3, f4, f7, f8, f9, f10, f11))),
levels AS (SELECT DISTINCT "column", v AS level FROM long WHERE split = 'train' AND v IS NOT NULL)
SELECT l.applicant_id, l."column", lv.level, CASE WHEN l.v = lv.level THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN levels lv ON l."column" = lv."column"
"""


def _valid_expr() -> Column:
    ok = (((F.col("split") == "train") & F.col("credit").isin(0, 1))
          | ((F.col("split") == "test") & F.col("credit").isNull()))
    return F.coalesce(ok, F.lit(False))


def _applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants").select(*COLUMNS)


def validate_applicants(applicants: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantined)`` rows, values passed through unchanged."""
    flag = _valid_expr()
    return applicants.where(flag), applicants.where(~flag)


def read_credit_applications(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every applicant row with ``is_valid``. Invalid rows are also written to ``quarantine``,
    by default a new folder beside the checkpoints."""
    applicants = _applicants(spark, data_dir)
    write_table(validate_applicants(applicants)[1], quarantine or scratch_path(spark, "applicant-quarantine"))
    return applicants.withColumn("is_valid", _valid_expr())


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_applicants(_applicants(spark, data_dir))[0]


def _train_rows(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("split") == "train")


def credit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``applicant_id, column, level, value``: indicators of training levels for every applicant."""
    applicants = _applicants(spark, data_dir)
    model = ft.fit_one_hot(_train_rows(applicants), CATEGORICAL)
    return ft.one_hot_long(applicants, model, "applicant_id")


def encode(valid: DataFrame, fit_on: DataFrame | None = None) -> tuple[DataFrame, ft.FeatureModel]:
    """``applicant_id, split, features, label`` with the encoding fitted on ``fit_on``
    (default: the training rows of ``valid``)."""
    model = ft.fit_features(fit_on if fit_on is not None else _train_rows(valid), NUMERIC, CATEGORICAL)
    out = valid.select("applicant_id", "split", model.vector().alias("features"),
                       F.col("credit").cast("int").alias("label"))
    return out, model


def credit_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One feature vector per applicant, labelled or not: numeric columns, then indicators."""
    return encode(_applicants(spark, data_dir))[0]


def standardize(encoded: DataFrame, fit_on: DataFrame) -> DataFrame:
    """Z-scores with the means and population deviations of ``fit_on``."""
    width = len(encoded.select("features").first()[0])
    scaler = ft.fit_scaler(fit_on, "features", width)
    return encoded.withColumn("features", scaler.apply(F.col("features")))


def _scale_parts(fit: DataFrame, other: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both parts z-scored with the statistics of ``fit``."""
    return standardize(fit, fit), standardize(other, fit)


def credit_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vectors z-scored with training statistics (population deviation)."""
    encoded = encode(_applicants(spark, data_dir))[0].persist(StorageLevel.MEMORY_AND_DISK)
    return standardize(encoded, encoded.where(F.col("split") == "train"))


def _encoded_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    encoded = compact(encode(_valid(spark, data_dir))[0])
    train = encoded.where(F.col("split") == "train").select("applicant_id", "features", "label")
    test = encoded.where(F.col("split") == "test").select("applicant_id", "features", "label")
    return train, test


def credit_smote(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Training rows plus synthetic minority rows until both labels are equally common."""
    train, _ = _encoded_parts(spark, data_dir)
    return ft.smote(train, seed=seed)


def credit_kfold(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``applicant_id, fold``: shuffled folds of near-equal size over training applicants."""
    return ft.kfold(_train_rows(_applicants(spark, data_dir)), "applicant_id", k, seed)


def credit_stratified_folds(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    """``applicant_id, label, fold``: folds that keep each label's share."""
    train = _train_rows(_applicants(spark, data_dir)).select("applicant_id", F.col("credit").cast("int").alias("label"))
    return ft.kfold(train, "applicant_id", k, seed, by=["label"], tag="stratified")


def credit_holdout_split(spark: SparkSession, data_dir: str, test_share: float = HOLDOUT_TEST_SHARE,
                         seed: int = SEED) -> DataFrame:
    """``applicant_id, part``: a seeded 75/25 train/test split of training applicants."""
    return ft.holdout(_train_rows(_applicants(spark, data_dir)), "applicant_id", test_share, seed)


def _ids(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("applicant_id", "id")


def credit_holdout_f1(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per-class F1 and accuracy of Gaussian naive Bayes on a 75/25 holdout split."""
    valid = _valid(spark, data_dir)
    train_rows = _train_rows(valid)
    parts = credit_holdout_split(spark, data_dir, HOLDOUT_TEST_SHARE, seed)
    rows = train_rows.join(parts, "applicant_id").persist(StorageLevel.MEMORY_AND_DISK)
    fit_rows = rows.where(F.col("part") == "train")
    encoded, _ = encode(rows, fit_on=fit_rows)
    encoded = encoded.join(parts, "applicant_id")
    fit = _ids(encoded.where(F.col("part") == "train"))
    held = _ids(encoded.where(F.col("part") == "test"))
    pred = cl.gaussian_nb(fit, held)
    return cl.f1_table(pred, held)


def _predict(spark: SparkSession, data_dir: str, model: Callable[[DataFrame, DataFrame], DataFrame],
             oversample: bool = True, scale: bool = False, seed: int = SEED) -> DataFrame:
    train, test = _encoded_parts(spark, data_dir)
    if scale:
        train, test = _scale_parts(train, test)
    fit = ft.smote(train, seed=seed).drop("synthetic") if oversample else train
    # Model fitting scans its input several times; write it once instead of re-deriving it.
    fit = compact(fit)
    out = model(_ids(fit), _ids(test))
    return out.select(F.col("id").alias("applicant_id"), "prediction", "probability")


def credit_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-applicant predictions of Gaussian naive Bayes fitted on training applicants."""
    return _predict(spark, data_dir, cl.gaussian_nb, oversample=False)


def credit_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM on standardised, oversampled training rows, with Platt probabilities."""
    return _predict(spark, data_dir, cl.linear_svm, scale=True)


def credit_bagged_trees(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Bagged unpruned trees on oversampled training rows."""
    return _predict(spark, data_dir, lambda a, b: cl.bagged_trees(a, b, trees))


def credit_random_forest(spark: SparkSession, data_dir: str, trees: int = TREES) -> DataFrame:
    """Random forest (Gini, depth 8, square root of the features per split)."""
    return _predict(spark, data_dir, lambda a, b: cl.random_forest(a, b, trees))


def credit_feature_importance(spark: SparkSession, data_dir: str, trees: int = TREES, seed: int = SEED) -> DataFrame:
    """``position, column, level, importance``: what each encoded feature adds to the random forest.

    ``level`` is null for numeric columns. Features that no tree splits on have 0.
    """
    encoded, model = encode(_valid(spark, data_dir))
    train = compact(_train_rows(encoded).select("applicant_id", "features", "label"))
    shares = cl.forest_importance(_ids(compact(ft.smote(train, seed=seed).drop("synthetic"))), trees)
    features = [(c, None) for c in model.numeric] + [(c, level) for c, level, _ in model.one_hot.indicators()]
    return spark.createDataFrame([(i, *names, share) for i, (names, share) in enumerate(zip(features, shares, strict=True))],
                                 "position int, column string, level string, importance double")


DEFAULT_BOOST_TREE = cl.TreePlan("gini", 3, 2)


def credit_adaboost(spark: SparkSession, data_dir: str, rounds: int = BOOST_ROUNDS,
                    plan: cl.TreePlan = DEFAULT_BOOST_TREE) -> DataFrame:
    """Real AdaBoost of weighted trees on oversampled training rows."""
    return _predict(spark, data_dir, lambda a, b: cl.adaboost(a, b, plan, rounds))


def _folds(train: DataFrame, k: int, seed: int, stratified: bool) -> list[cl.FoldData]:
    """Training and validation part per fold of the encoded training rows."""
    by = ["label"] if stratified else []
    assigned = ft.kfold(train, "applicant_id", k, seed, by=by, tag="stratified" if stratified else "fold")
    if stratified:
        assigned = assigned.drop("label")
    tagged = compact(train.join(assigned, "applicant_id"))
    first_id = int(tagged.agg(F.max("applicant_id")).first()[0]) + 1
    out = []
    for f in range(k):
        out.append(cl.FoldData(f, tagged.where(F.col("fold") != f).drop("fold"), tagged.where(F.col("fold") == f).drop("fold"),
                               {"first_id": first_id}))
    return out


def _fold_tables(folds: list[cl.FoldData], seed: int, oversample: bool = True) -> tuple[DataFrame, DataFrame]:
    """Training and held-out rows of all folds, the fold as ``group``; training parts are oversampled, each on its own.

    Synthetic ids start above every id of the fold, held-out part included.
    """
    def training(fold: cl.FoldData) -> DataFrame:
        rows = fold.train
        if oversample:
            rows = cut_lineage(ft.smote(rows, seed=seed, tag=f"smote:{fold.fold}", first_id=fold.extra["first_id"]).drop("synthetic"))
        return rows.withColumn("group", F.lit(fold.fold))

    def union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return _ids(compact(out))

    return (union(cl.run_parallel([lambda f=f: training(f) for f in folds])),
            union([fold.valid.withColumn("group", F.lit(fold.fold)) for fold in folds]))


def random_search(train: DataFrame, plans: list[cl.TreePlan], k: int = FOLDS, seed: int = SEED) -> list[float]:
    """Mean class-1 F1 of each tree plan over ``k`` stratified folds, with SMOTE
    applied inside each training part only. All trees of all folds grow in one go."""
    fit, held = _fold_tables(_folds(train, k, seed, stratified=True), seed)
    return cl.mean_f1(cl.compare_trees(fit, held, plans), held)


def credit_random_search(spark: SparkSession, data_dir: str, count: int = SEARCH_SETTINGS,
                         seed: int = SEED) -> DataFrame:
    """``setting, impurity, max_depth, min_rows_per_leaf, mean_f1, is_best`` for seeded tree settings."""
    train, _ = _encoded_parts(spark, data_dir)
    plans = cl.draw_tree_plans(count, seed)
    scores = random_search(train, plans, seed=seed)
    best = min(range(count), key=lambda i: (-scores[i], i))
    rows = [(i + 1, p.impurity, p.max_depth, p.min_rows, float(scores[i]), i == best) for i, p in enumerate(plans)]
    return spark.createDataFrame(
        rows, "setting int, impurity string, max_depth int, min_rows_per_leaf int, mean_f1 double, is_best boolean")


def _balanced_weights(rows: DataFrame) -> DataFrame:
    """Add ``weight = n / (2 n_label)``, counted within each ``group``."""
    counts = rows.groupBy("group", "label").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("group").agg(F.sum("_n").alias("_all"))
    return (rows.join(counts, ["group", "label"]).join(totals, "group")
            .withColumn("weight", F.col("_all") / (2.0 * F.col("_n"))).drop("_n", "_all"))


def credit_grid_search(spark: SparkSession, data_dir: str, seed: int = SEED,
                       trees: tuple[int, ...] = GRID_TREES) -> DataFrame:
    """Class-balanced random forests over a grid, scored by stratified ten-fold class-1 F1.

    One forest per fold, feature rule and impurity answers for all sizes and depths.
    """
    train, _ = _encoded_parts(spark, data_dir)
    fit, held = _fold_tables(_folds(train, FOLDS, seed, stratified=True), seed, oversample=False)
    weighted = compact(_balanced_weights(fit))
    binning = fit_binning(weighted)
    means: dict[tuple, float] = {}
    for rule in GRID_FEATURES:
        for impurity in GRID_IMPURITIES:
            plan = cl.TreePlan(impurity, features_per_split=rule, seed=seed)
            scores = cl.mean_f1(cl.compare_forests(weighted, held, plan, trees, GRID_DEPTHS, binning), held)
            means |= {(t, rule, d, impurity): scores[i * len(GRID_DEPTHS) + j]
                      for i, t in enumerate(trees) for j, d in enumerate(GRID_DEPTHS)}
    grid = [(t, f, d, i) for t in trees for f in GRID_FEATURES for d in GRID_DEPTHS for i in GRID_IMPURITIES]
    best = max(grid, key=lambda setting: means[setting])  # the first of equals, in the order of the grid
    return spark.createDataFrame([(*setting, float(means[setting]), setting == best) for setting in grid],
                                 "trees int, features_per_split string, max_depth int, impurity string, mean_f1 double, is_best boolean")


MODELS = ("bagged_trees", "linear_svm", "gaussian_nb", "adaboost", "random_forest")


def held_out_predictions(train: DataFrame, k: int = FOLDS, seed: int = SEED, rounds: int = BOOST_ROUNDS, n_trees: int = TREES,
                         models: tuple[str, ...] = MODELS) -> DataFrame:
    """``model, group, id, prediction, probability, label``: every training applicant, predicted by the fold that held it out.

    Each fold's training part is oversampled on its own, the held-out part never is.
    Every model has the settings of its own job. A model fits all folds at once.
    """
    folds = _folds(train, k, seed, stratified=False)
    fit, held = _fold_tables(folds, seed)
    fits = {"bagged_trees": lambda: cl.bagged_trees(fit, held, n_trees), "random_forest": lambda: cl.random_forest(fit, held, n_trees),
            "gaussian_nb": lambda: cl.gaussian_nb(fit, held), "adaboost": lambda: cl.adaboost(fit, held, DEFAULT_BOOST_TREE, rounds)}
    if "linear_svm" in models:
        # Scaled before oversampling, by each fold's own training rows.
        scaled = cl.run_parallel([lambda f=f: cl.FoldData(f.fold, *_scale_parts(f.train, f.valid), f.extra) for f in folds])
        fits["linear_svm"] = lambda: cl.linear_svm(*_fold_tables(scaled, seed))
    truth = held.select(F.col("group").cast("int").alias("group"), "id", "label")
    found = cl.run_parallel([lambda name=name: cut_lineage(fits[name]().withColumn("model", F.lit(name))) for name in models])
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.join(truth, ["group", "id"]).select("model", "group", "id", "prediction", "probability", "label")


def credit_classifier_comparison(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = SEED,
                                 rounds: int = BOOST_ROUNDS, n_trees: int = TREES, models: tuple[str, ...] = MODELS) -> DataFrame:
    """``model, label, mean_f1``: ten-fold F1 per class of five classifiers.

    Input rows are validated first (types, split and label).
    """
    train, _ = _encoded_parts(spark, data_dir)
    found = held_out_predictions(train, k, seed, rounds, n_trees, models)
    counted = found.groupBy("model", "group").agg(*[c for y in (0, 1) for c in (
        F.count_if((F.col("label") == y) & (F.col("prediction") == y)).alias(f"hit{y}"),
        (F.count_if(F.col("label") == y) + F.count_if(F.col("prediction") == y)).alias(f"all{y}"))])
    rows = counted.select("model", F.explode(F.array(*[F.struct(F.lit(y).alias("label"), F.coalesce(F.try_divide(
        2.0 * F.col(f"hit{y}"), F.col(f"all{y}")), F.lit(0.0)).alias("f1")) for y in (0, 1)])).alias("s"))
    return rows.groupBy("model", "s.label").agg(F.avg("s.f1").alias("mean_f1"))


def credit_roc_curves(spark: SparkSession, data_dir: str, k: int = FOLDS, seed: int = SEED,
                      rounds: int = BOOST_ROUNDS, n_trees: int = TREES, output: str | None = None) -> DataFrame:
    """``model, threshold_pct, tp, fp, tpr, fpr, auc`` of the five classifiers for thresholds 0 to 100 percent.

    Every labelled applicant counts once per model, with the probability from the fit
    that held it out; these probabilities are also written to ``output``, by default a
    new folder beside the checkpoints. ``auc`` is the chance that a random applicant
    with label 1 gets a higher probability than one with label 0, ties counting half.
    """
    train, _ = _encoded_parts(spark, data_dir)
    path = output or scratch_path(spark, "held-out-probabilities")
    write_table(held_out_predictions(train, k, seed, rounds, n_trees), path)
    return roc_curves(spark.read.parquet(path))


def roc_curves(found: DataFrame) -> DataFrame:
    """The curve and its area for each ``model`` of ``found`` (``probability``, ``label``)."""
    ones, zeros = (F.count_if(F.col("label") == y) for y in (1, 0))
    # Equal probabilities are one step of the curve; steps below give full pairs, the step itself half ones.
    steps = found.groupBy("model", "probability").agg(ones.alias("ones"), zeros.alias("zeros"))
    below = F.sum("zeros").over(Window.partitionBy("model").orderBy("probability")) - F.col("zeros") / 2
    area = (steps.select("model", "ones", "zeros", (F.col("ones") * below).alias("pairs")).groupBy("model")
            .agg(F.sum("ones").alias("n1"), F.sum("zeros").alias("n0"), F.sum("pairs").alias("pairs")))
    # An applicant is flagged up to its own threshold.
    reached = found.select("model", "label", F.explode(F.sequence(F.lit(0), F.lit(100))).alias("threshold_pct"), "probability")
    counts = reached.groupBy("model", "threshold_pct").agg(
        F.count_if((F.col("label") == 1) & (F.col("probability") >= F.col("threshold_pct") / 100)).alias("tp"),
        F.count_if((F.col("label") == 0) & (F.col("probability") >= F.col("threshold_pct") / 100)).alias("fp"))
    share = lambda a, b: F.coalesce(F.try_divide(F.col(a).cast("double"), F.col(b)), F.lit(0.0))
    return counts.join(area, "model").select(
        "model", "threshold_pct", "tp", "fp", share("tp", "n1").alias("tpr"), share("fp", "n0").alias("fpr"),
        F.coalesce(F.try_divide(F.col("pairs").cast("double"), F.col("n1") * F.col("n0")), F.lit(0.0)).alias("auc"))


def credit_adaboost_predictions(spark: SparkSession, data_dir: str, rounds: int = BOOST_ROUNDS,
                                count: int = SEARCH_SETTINGS, seed: int = SEED,
                                output: str | None = None) -> DataFrame:
    """Boosted trees tuned by random search, refitted on all training applicants.

    The tree setting with the best ten-fold class-1 F1 drives boosting on the
    oversampled training rows; every test applicant gets a 0/1 prediction. The
    predictions are also written one per line in ``applicant_id`` order to
    ``output``, by default a new folder beside the checkpoints.
    """
    train, test = _encoded_parts(spark, data_dir)
    plans = cl.draw_tree_plans(count, seed)
    scores = random_search(train, plans, seed=seed)
    best = plans[min(range(count), key=lambda i: (-scores[i], i))]
    fit = compact(ft.smote(train, seed=seed).drop("synthetic"))
    test_rows = test.withColumn("label", F.lit(None).cast("int"))
    out = cut_lineage(cl.adaboost(_ids(fit), _ids(test_rows), best, rounds).select(
        F.col("id").alias("applicant_id"), "prediction", "probability"))
    write_predictions(out, output or scratch_path(spark, "credit-predictions"), "applicant_id", "prediction")
    return out
