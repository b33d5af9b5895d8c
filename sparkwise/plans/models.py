"""Model-fitting jobs: logistic models, naive Bayes, neighbours, SVMs, trees, ensembles."""

from __future__ import annotations

import math
from collections import Counter
from itertools import count

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_bucket
from ..operators import classifiers as C
from ..operators.arrays import map_matrix, random_fourier, random_tensor_sketch
from ..operators.glm import fit_hinge_svm, fit_logistic, fit_logistic_grid, fit_svm_grid
from ..operators import knn as K
from ..operators.forests import forest_votes
from ..operators.images import valid_images
from ..operators.scale import StandardScaler
from ..operators.trees import BoostedStumps
from ..session import shared_dir
from ..sources.tables import TUMOR_MEASURES, read_table

DIGITS = "digits_8"
HANDWRITTEN = "handwritten_28"


# --- tumour diagnosis: logistic, SVM, trees ----------------------------------------------------


def _tumors(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "tumor_samples")


def _tumor_arrays(spark, data_dir, rows: DataFrame | None = None) -> DataFrame:
    """Tumour rows with ``x``, the 30 measures standardised by mean and population deviation."""
    df = _tumors(spark, data_dir)
    scaler = StandardScaler(TUMOR_MEASURES).fit(df if rows is None else rows)
    return df.select("sample_id", "diagnosis", F.array(*[scaler.expr(c) for c in TUMOR_MEASURES]).alias("x"))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression (C = 1) of diagnosis on standardised measurements."""
    fit = fit_logistic(_tumor_arrays(spark, data_dir), "x", "diagnosis", 1.0, 0.0)
    terms = [("intercept", fit.intercept)] + [(f, float(v)) for f, v in zip(TUMOR_MEASURES, fit.coef)]
    return spark.createDataFrame(terms, "term string, coefficient double")


PENALTIES = (("l1", 1.0), ("l2", 0.0), ("elasticnet", 0.5))
STRENGTHS = (0.01, 0.1, 1.0, 10.0)


def logistic_penalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """L1, L2 and elastic-net fits over a grid of strengths; the grid shares every data pass."""
    grid = [(p, r, c) for p, r in PENALTIES for c in STRENGTHS]
    fits = fit_logistic_grid(_tumor_arrays(spark, data_dir), "x", "diagnosis", [(c, r) for _, r, c in grid])
    rows = []
    for (p, _, c), fit in zip(grid, fits):
        top = max([abs(float(v)) for v in fit.coef] + [1.0])
        coef = [0.0 if abs(v) < 1e-6 * top else float(v) for v in fit.coef]
        rows += [(p, c, "intercept", fit.intercept)] + [(p, c, f, v) for f, v in zip(TUMOR_MEASURES, coef)]
    return spark.createDataFrame(rows, "penalty string, c double, term string, coefficient double")


def linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-margin linear SVM (C = 1) on standardised measures: scores and support rows."""
    df = _tumor_arrays(spark, data_dir).withColumn("y", F.when(F.col("diagnosis") == 1, 1.0).otherwise(-1.0))
    fit = fit_hinge_svm(df, "x", "y", c=1.0)
    out = df.select("sample_id", "diagnosis", "y", fit.margin(F.col("x")).alias("score"))
    return out.select("sample_id", "diagnosis", "score", (F.col("y") * F.col("score") <= 1 + 1e-6).alias("is_support"))


def _tumor_split(spark, data_dir, cut: int = 67):
    df = _tumors(spark, data_dir)
    return C.assemble(df, TUMOR_MEASURES).withColumn("is_train", hash_bucket("sample_id") < cut).withColumn(
        "label", F.col("diagnosis").cast("double")
    )


def tree_classifier(spark: SparkSession, data_dir: str, criterion: str = "gini", max_depth: int = 5,
                    min_leaf: int = 1, weight_col: str | None = None) -> DataFrame:
    df = _tumor_split(spark, data_dir)
    tree = DecisionTreeClassifier(impurity=criterion, maxDepth=max_depth, minInstancesPerNode=min_leaf, maxBins=64, seed=42)
    if weight_col:
        tree.setWeightCol(weight_col)
    model = tree.fit(df.where("is_train"))
    return model.transform(df.where(~F.col("is_train"))).select(
        "sample_id", "diagnosis", F.col("prediction").cast("int").alias("predicted")
    )


def tree_rules(spark: SparkSession, data_dir: str, max_depth: int = 3) -> DataFrame:
    """Each leaf of a fitted diagnosis tree as a readable rule, with its rows and purity on the table."""
    df = _tumor_split(spark, data_dir)
    model = DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, seed=42, leafCol="leaf").fit(df.where("is_train"))
    rules = _leaf_rules(model, TUMOR_MEASURES)
    leaves = spark.createDataFrame(rules, "leaf double, rule string, prediction_of_leaf int")
    scored = model.transform(df).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("purity"),
    )
    return leaves.join(scored, "leaf", "left").select(
        F.col("leaf").cast("int").alias("leaf"), "rule", F.col("prediction_of_leaf").alias("predicted"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "purity",
    )


def _leaf_rules(model, names: list[str]) -> list[tuple]:
    """Walk the fitted tree (model-sized state) and write each leaf's conditions."""
    root = model._call_java("rootNode")
    out: list[tuple] = []
    counter = [0]

    def walk(node, conds):
        if node.getClass().getSimpleName() == "LeafNode":
            out.append((float(counter[0]), " and ".join(conds) or "true", int(node.prediction())))
            counter[0] += 1
            return
        split = node.split()
        f = names[split.featureIndex()]
        thr = split.threshold()
        walk(node.leftChild(), conds + [f"{f} <= {thr:.6g}"])
        walk(node.rightChild(), conds + [f"{f} > {thr:.6g}"])

    walk(root, [])
    return out


def tree_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-complexity path: for increasing alpha, the pruned tree's leaves, depth, impurity and test accuracy.

    The full tree is grown once on the cluster and pruned on its small node
    table (weakest link first). The test rows are counted once, by leaf of the
    full tree and diagnosis; a pruned tree's accuracy follows from these counts,
    because each of its leaves holds whole leaves of the full tree.
    """
    df = _tumor_split(spark, data_dir)
    model = DecisionTreeClassifier(maxDepth=10, maxBins=64, seed=42, leafCol="leaf").fit(df.where("is_train"))
    n_train = float(df.where("is_train").count())
    tested = model.transform(df.where(~F.col("is_train"))).groupBy("leaf", "diagnosis").count().collect()
    n_test = sum(r["count"] for r in tested)
    by_leaf: dict[int, Counter] = {}
    for r in tested:
        by_leaf.setdefault(int(r["leaf"]), Counter())[r["diagnosis"]] += r["count"]
    ids, leaf_numbers = count(), count()

    def build(node):
        counts = np.array([float(v) for v in node.impurityStats().stats()])
        tot = counts.sum()
        out = {"id": next(ids), "err": 0.0 if tot <= 0 else tot / n_train * (1.0 - float(((counts / tot) ** 2).sum()))}
        if node.getClass().getSimpleName() == "LeafNode":
            out["tested"] = by_leaf.get(next(leaf_numbers), Counter())
        else:
            out.update(l=build(node.leftChild()), r=build(node.rightChild()))
            out["tested"] = out["l"]["tested"] + out["r"]["tested"]
        out["right"] = out["tested"][int(np.argmax(counts))]
        return out

    tree = build(model._call_java("rootNode"))

    def pruned(n, cut, links):
        """Impurity, leaves, depth and right test rows below ``n``; ``links`` gets the strength of each inner node."""
        if "l" not in n or n["id"] in cut:
            return n["err"], 1, 0, n["right"]
        (a, la, da, ra), (b, lb, db, rb) = pruned(n["l"], cut, links), pruned(n["r"], cut, links)
        links.append(((n["err"] - (a + b)) / (la + lb - 1), n["id"]))
        return a + b, la + lb, 1 + max(da, db), ra + rb

    rows, cut, alpha = [], set(), 0.0
    while True:
        links: list[tuple] = []
        impurity, leaves, depth, right = pruned(tree, cut, links)
        rows.append((len(rows), float(alpha), leaves, depth, float(impurity), right / n_test if n_test else None))
        if not links:
            break
        alpha = max(0.0, min(v for v, _ in links))
        cut = cut | {i for v, i in links if v <= alpha + 1e-12}
    return spark.createDataFrame(rows, "step int, ccp_alpha double, n_leaves int, depth int, impurity double, test_accuracy double")


def adaboost(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    df = _tumors(spark, data_dir).select(
        "sample_id", "diagnosis", F.array(*[F.col(c) for c in TUMOR_MEASURES]).alias("x"),
        F.when(F.col("diagnosis") == 1, 1).otherwise(-1).alias("y"),
        (hash_bucket("sample_id") < 67).alias("is_train"),
    )
    model = BoostedStumps(rounds=rounds).fit(df.where("is_train"), "x", "y")
    return df.where(~F.col("is_train")).select("sample_id", "diagnosis", model.predict(F.col("x")).alias("predicted"))


def decision_grid(spark: SparkSession, data_dir: str, steps: int = 50) -> DataFrame:
    """Predicted diagnosis of a two-feature logistic model over a regular mesh of those features."""
    fx, fy = "radius_mean", "texture_mean"
    df = C.assemble(_tumors(spark, data_dir), [fx, fy]).withColumn("label", F.col("diagnosis").cast("double"))
    model = C.logistic(df.count(), 1.0).fit(df)
    b = df.agg(F.min(fx), F.max(fx), F.min(fy), F.max(fy)).first()
    mesh = spark.range(steps * steps).select(
        (F.col("id") / steps).cast("int").alias("i"), (F.col("id") % steps).cast("int").alias("j")
    ).select(
        "i", "j",
        (F.lit(b[0]) + (F.lit(b[1]) - F.lit(b[0])) * F.col("i") / (steps - 1)).alias(fx),
        (F.lit(b[2]) + (F.lit(b[3]) - F.lit(b[2])) * F.col("j") / (steps - 1)).alias(fy),
    )
    out = model.transform(C.assemble(mesh, [fx, fy]))
    return out.select("i", "j", fx, fy, F.col("prediction").cast("int").alias("predicted"), C.positive_probability().alias("p"))


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload in a new session, rescore; both scores must agree bit for bit."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import SQLTransformer, VectorAssembler

    df = _tumors(spark, data_dir)
    scaler = StandardScaler(TUMOR_MEASURES).fit(df)
    standardize = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"(CAST({c} AS DOUBLE) - {float(scaler.means[c])!r}) / {float(scaler.stds[c])!r} AS z_{c}" for c in TUMOR_MEASURES
    ) + " FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"z_{c}" for c in TUMOR_MEASURES], outputCol="features")
    prepared = df.withColumn("label", F.col("diagnosis").cast("double"))
    pipe = Pipeline(stages=[standardize, assembler, C.logistic(df.count())]).fit(prepared)
    before = pipe.transform(prepared).select("sample_id", C.positive_probability().alias("score_before"))
    path = shared_dir(spark, "model")
    pipe.write().overwrite().save(path)
    other = spark.newSession()
    reloaded = PipelineModel.load(path)
    after = reloaded.transform(other.read.schema(df.schema).parquet(f"{data_dir}/tumor_samples.parquet")).select(
        "sample_id", C.positive_probability().alias("score_after")
    )
    joined = before.join(after, "sample_id")
    return joined.withColumn("same", F.col("score_before").eqNullSafe(F.col("score_after")))


# --- digit images: naive Bayes, neighbours, multinomial logistic, SVMs, forests ------------------


def _digits(spark, data_dir) -> DataFrame:
    return valid_images(read_table(spark, data_dir, "images"), [DIGITS])


def gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _digits(spark, data_dir)
    model = C.GaussianNB(1e-9).fit(df.where(F.col("split") == "train"), "pixels", "label", 64)
    return df.where(F.col("split") == "test").select("image_id", "label", model.predict("pixels").alias("predicted"))


def _knn_sets(df: DataFrame, scale: float = 1.0):
    train = df.where(F.col("split") == "train").select(
        F.col("image_id").alias("rid"), F.transform("pixels", lambda v: v.cast("double") / F.lit(scale)).alias("v"), "label")
    test = df.where(F.col("split") == "test").select(
        F.col("image_id").alias("qid"), F.transform("pixels", lambda v: v.cast("double") / F.lit(scale)).alias("v"), "label")
    return train, test


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5, metric: str = "euclidean",
                 weights: str = "uniform") -> DataFrame:
    """Exact k-nearest-neighbour vote of every test digit against all training digits."""
    train, test = _knn_sets(_digits(spark, data_dir))
    cands = K.knn_candidates(test.select("qid", "v"), train, k, metric)
    pred = K.vote(cands, k, weights)
    return test.select(F.col("qid").alias("image_id"), "label").join(
        pred.withColumnRenamed("qid", "image_id"), "image_id"
    ).select("image_id", "label", "predicted")


KNN_GRID = [(k, w) for k in (1, 3, 5, 7, 9, 11) for w in ("uniform", "distance")]


def grid_search(spark: SparkSession, data_dir: str, folds: int = 8) -> DataFrame:
    """Neighbour count and weighting chosen by stratified 8-fold accuracy, refit scored on test.

    One neighbour search at the largest k (references restricted to other
    folds) serves every grid entry.
    """
    from ..operators.sampling import stratified_folds

    df = _digits(spark, data_dir)
    train, test = _knn_sets(df)
    train = stratified_folds(train, "rid", "label", folds).persist()
    queries = train.select(F.col("rid").alias("qid"), "v", "fold")
    kmax = max(k for k, _ in KNN_GRID)
    cands = K.knn_candidates(queries, train, kmax, exclude_same_fold=True).persist()
    truth = train.select(F.col("rid").alias("qid"), F.col("label").alias("actual"), "fold")
    preds = K.vote_grid(cands, KNN_GRID).join(truth, "qid")
    per_fold = preds.groupBy("k", "weights", "fold").agg(
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("acc")
    ).collect()
    accs: dict[tuple, list] = {}
    for r in per_fold:
        accs.setdefault((r["k"], r["weights"]), []).append(r["acc"])
    scores = [(k, w, float(np.mean(accs[(k, w)])), float(np.std(accs[(k, w)]))) for k, w in KNN_GRID]
    order = sorted(range(len(scores)), key=lambda i: (-scores[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    best_k, best_w = scores[order[0]][0], scores[order[0]][1]
    test_cands = K.knn_candidates(test.select("qid", "v"), train.drop("fold"), best_k)
    test_pred = K.vote(test_cands, best_k, best_w).join(test.select("qid", F.col("label").alias("actual")), "qid")
    test_acc = test_pred.agg(F.avg((F.col("predicted") == F.col("actual")).cast("double"))).first()[0]
    cands.unpersist()
    train.unpersist()
    rows = [(k, w, m, sd, rank[i], test_acc if rank[i] == 1 else None) for i, (k, w, m, sd) in enumerate(scores)]
    return spark.createDataFrame(rows, "k int, weights string, mean_accuracy double, std double, rank int, test_accuracy double")


def knn_approx(spark: SparkSession, data_dir: str, k: int = 5, recall: float = 0.98) -> DataFrame:
    """Vote of the k nearest handwritten images, searched for only in the cells near each query."""
    train, test = _knn_sets(valid_images(read_table(spark, data_dir, "images"), [HANDWRITTEN]))
    pred = K.vote(K.nearby_candidates(test.select("qid", "v"), train, k, recall), k)
    return test.select(F.col("qid").alias("image_id"), "label").join(
        pred.withColumnRenamed("qid", "image_id"), "image_id"
    ).select("image_id", "label", "predicted")


def _digit_vectors(spark, data_dir):
    df = _digits(spark, data_dir)
    return C.array_features(df, "pixels", "features", 16.0).withColumn("y", F.col("label").cast("double"))


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _digit_vectors(spark, data_dir)
    train = df.where(F.col("split") == "train").persist()
    model = C.logistic(train.count(), 1.0, 0.0, family="multinomial", label="y").fit(train)
    probs = vector_to_array(F.col("probability"))
    out = model.transform(df.where(F.col("split") == "test")).select(
        "image_id", "label", C.first_argmax(probs).alias("predicted"), F.array_max(probs).alias("p_max")
    )
    return out


def multiclass_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest (largest score wins) and one-vs-one (most pairwise wins) linear SVMs.

    All 10 + 45 binary problems are fitted together: each Newton pass over the
    training rows updates every one of them.
    """
    df = _digits(spark, data_dir).withColumn("x", F.transform("pixels", lambda v: v.cast("double") / 16.0))
    train = df.where(F.col("split") == "train")
    classes = sorted(r[0] for r in train.select("label").distinct().collect())
    pairs = [(a, b) for i, a in enumerate(classes) for b in classes[i + 1:]]
    problems = [([c], None) for c in classes] + [([b], [a]) for a, b in pairs]
    fits = fit_svm_grid(train, "x", "label", problems, c=1.0)
    ovr, ovo = fits[: len(classes)], fits[len(classes):]
    x = F.col("x")
    ovr_scores = F.array(*[f.margin(x) for f in ovr])
    ovr_pred = F.element_at(F.array(*[F.lit(c) for c in classes]), C.first_argmax(ovr_scores) + 1)
    wins = {c: F.lit(0) for c in classes}
    for (a, b), f in zip(pairs, ovo):
        pos = (f.margin(x) > 0).cast("int")
        wins[b] = wins[b] + pos
        wins[a] = wins[a] + (1 - pos)
    ovo_pred = F.element_at(F.array(*[F.lit(c) for c in classes]), C.first_argmax(F.array(*[wins[c] for c in classes])) + 1)
    out = df.where(F.col("split") == "test").select(
        "image_id", "label", ovr_pred.cast("int").alias("ovr"), ovo_pred.cast("int").alias("ovo")
    )
    return out.select("image_id", "label", F.explode(F.array(
        F.struct(F.lit("ovr").alias("strategy"), F.col("ovr").alias("predicted")),
        F.struct(F.lit("ovo").alias("strategy"), F.col("ovo").alias("predicted")),
    )).alias("s")).select("s.strategy", "image_id", "label", "s.predicted")


def kernel_svm(spark: SparkSession, data_dir: str, n_features: int = 256, degree: int = 2, seed: int = 42) -> DataFrame:
    """RBF and polynomial kernel SVMs of digits: explicit feature maps, then one-vs-rest linear SVMs.

    Random Fourier features sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), approximate
    the RBF kernel, a tensor sketch the polynomial one. Both are computed in
    Arrow batches. Gamma is one over the pixels' number times their variance in
    the training images.
    """
    df = _digits(spark, data_dir).select("image_id", "split", "label", "pixels")
    pixels = df.where(F.col("split") == "train").select(F.size("pixels").alias("size"), F.explode("pixels").alias("v"))
    size, variance = pixels.agg(F.first("size"), F.var_pop("v")).first()
    gamma = 1 / (size * variance)
    rng = np.random.default_rng(seed)
    w, b = rng.normal(0.0, math.sqrt(2 * gamma), size=(n_features, size)), rng.uniform(0, 2 * math.pi, size=n_features)
    maps = {"rbf": random_fourier(w, b), "polynomial": random_tensor_sketch(size, n_features, degree, gamma, seed)}
    kernels = [_one_vs_rest(map_matrix(df, "pixels", "z", fn)).withColumn("kernel", F.lit(name)) for name, fn in maps.items()]
    return kernels[0].unionByName(kernels[1]).select("kernel", "image_id", "label", "predicted")


def _one_vs_rest(mapped: DataFrame) -> DataFrame:
    """The class of every test row by linear SVMs on ``z``, one for each label of the training rows; all are fitted in the same passes."""
    train = mapped.where(F.col("split") == "train")
    classes = sorted(r[0] for r in train.select("label").distinct().collect())
    fits = fit_svm_grid(train, "z", "label", [([label], None) for label in classes], c=1.0)
    weights, intercepts = np.array([f.coef for f in fits]), np.array([f.intercept for f in fits])
    scored = map_matrix(mapped.where(F.col("split") == "test").select("image_id", "label", "z"), "z", "margins", lambda z: z @ weights.T + intercepts)
    predicted = F.element_at(F.array(*map(F.lit, classes)), C.first_argmax(F.col("margins")) + 1)
    return scored.select("image_id", "label", predicted.cast("int").alias("predicted"))


def _forest_job(spark, data_dir, tried: int | None, trees: int = 100) -> DataFrame:
    df = _digits(spark, data_dir).select("split", F.col("image_id").alias("id"), "label", F.col("pixels").alias("x"))
    return forest_votes(df.where(F.col("split") == "train"), df.where(F.col("split") == "test"), trees, tried).withColumnRenamed("id", "image_id")


def bagged_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 unpruned trees on bootstrap resamples, every pixel available at each split; hard vote."""
    return _forest_job(spark, data_dir, None).select("image_id", "label", "predicted", "votes")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 bootstrap trees with sqrt(64) = 8 candidate pixels per split; hard vote."""
    return _forest_job(spark, data_dir, 8).select("image_id", "label", "predicted")


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise-constant fits of depth 2 and 5 to the training curve, scored on test points."""
    pts = read_table(spark, data_dir, "curve_points")
    train = C.assemble(
        pts.where(F.col("x_train").isNotNull() & F.col("y_train").isNotNull()).select(F.col("x_train").alias("x"), F.col("y_train").alias("y")),
        ["x"],
    )
    test = C.assemble(pts.where(F.col("x_test").isNotNull() & F.col("y_test").isNotNull()).select("point_id", F.col("x_test").alias("x")), ["x"])
    out = None
    for depth in (2, 5):
        model = DecisionTreeRegressor(featuresCol="features", labelCol="y", maxDepth=depth, maxBins=256, seed=42).fit(train)
        part = model.transform(test).select(F.lit(depth).alias("max_depth"), "point_id", F.col("prediction"))
        out = part if out is None else out.unionByName(part)
    return out
