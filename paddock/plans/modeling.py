"""Feature, label, metric and model jobs for the qualifying and podium models."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.models import metrics, pipelines
from paddock.models.pipelines import PODIUM_SPEC, Q3_SPEC
from paddock.operators import features
from paddock.plans.common import Tables
from paddock.sources import run_concurrently, run_folder, shared_root, write_table

TRAIN_BEFORE = features.HOLDOUT_YEARS[0]
# Two values each of tree depth, boosting rounds and step size (8 grid points).
PODIUM_GRID = [
    {"maxDepth": d, "maxIter": i, "stepSize": s} for d in (2, 4) for i in (8, 16) for s in (0.1, 0.3)
]


def label_in_q3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_in_q3(Tables(spark, tables_dir)["qualifying"])


def label_is_podium(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.label_is_podium(Tables(spark, tables_dir)["results"])


def rolling_q3_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.rolling_q3_rate(t["qualifying"], t["races"])


def driver_points_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.driver_points_form(t["driver_standings"], t["races"])


def constructor_points_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.constructor_points_form(t["constructor_standings"], t["races"])


def gap_to_pole(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.gap_to_pole(Tables(spark, tables_dir)["qualifying"])


def circuit_podium_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.circuit_podium_rate(t["results"], t["races"])


def pre_race_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return features.pre_race_standing(t["results"], t["driver_standings"], t["races"])


def q3_features(t: Tables) -> DataFrame:
    return features.q3_feature_table(t["qualifying"], t["races"], t["driver_standings"], t["constructor_standings"])


def podium_features(t: Tables) -> DataFrame:
    return features.podium_feature_table(t["results"], t["races"], t["qualifying"], t["driver_standings"], t["pit_stops"])


def q3_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q3_features(Tables(spark, tables_dir))


def podium_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return podium_features(Tables(spark, tables_dir))


def category_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category indexes fitted on training seasons of the qualifying table."""
    train = q3_features(Tables(spark, tables_dir)).filter(F.col("year") < TRAIN_BEFORE)
    return features.category_encoding(train)


def season_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test side of every model row: 2022-2024 are withheld for testing."""
    t = Tables(spark, tables_dir)
    q3 = q3_features(t).select(F.lit("q3").alias("model"), F.col("qualifyId").alias("row_id"), "year")
    podium = podium_features(t).select(F.lit("podium").alias("model"), F.col("resultId").alias("row_id"), "year")
    return q3.unionByName(podium).withColumn("split", features.holdout_split(F.col("year")))


def _split(df: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    labelled = df.filter(F.col(label).isNotNull())
    test = features.holdout_split(F.col("year")) == "test"
    return labelled.filter(~test), labelled.filter(test)


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed, encoded feature vectors of both models' rows (steps fitted on training rows)."""
    t = Tables(spark, tables_dir)
    frames = []
    for name, spec, table in (("q3", Q3_SPEC, q3_features(t)), ("podium", PODIUM_SPEC, podium_features(t))):
        prepared = pipelines.prepare(table, spec)
        train = prepared.filter(F.col("year") < TRAIN_BEFORE)
        model = Pipeline(stages=pipelines.feature_stages(spec)).fit(train)
        frames.append(
            model.transform(prepared).select(
                F.lit(name).alias("model"), F.col(spec.id_col).alias("row_id"),
                features.holdout_split(F.col("year")).alias("split"),
                F.col("label").cast("int").alias("label"), vector_to_array("features").alias("features"),
            )
        )
    return frames[0].unionByName(frames[1])


def q3_rate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline predictions: the rolling Q3 rate as the score of Q3 entry."""
    table = q3_features(Tables(spark, tables_dir))
    return table.filter(F.col("in_q3").isNotNull() & F.col("q3_rate").isNotNull()).select(
        F.col("in_q3").alias("label"), F.col("q3_rate").alias("score")
    )


def baseline_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(q3_rate_predictions(spark, tables_dir))


def precision_recall_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.precision_recall(q3_rate_predictions(spark, tables_dir))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = q3_rate_predictions(spark, tables_dir).withColumn(
        "prediction", F.when(F.col("score") >= 0.5, 1).otherwise(0)
    )
    return metrics.confusion_matrix(preds)


def calibration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.calibration_curve(q3_rate_predictions(spark, tables_dir))


def _materialized(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Checkpoint a model table once: each pipeline stage's fit then scans it instead of
    recomputing the feature plan, and the lineage is cut."""
    shared_root(spark)
    return df.checkpoint(eager=True)


def _fit_and_score(spark: SparkSession, tables_dir: str, spec, table_fn, classifier) -> DataFrame:
    train, test = _split(_materialized(spark, table_fn(Tables(spark, tables_dir))), spec.label)
    model = pipelines.fit(train, spec, classifier)
    return pipelines.score(model, test, spec)


def q3_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on training seasons, scored on the holdout."""
    return _fit_and_score(spark, tables_dir, Q3_SPEC, q3_features, pipelines.logistic())


def q3_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest (fixed seed) on training seasons, scored on the holdout."""
    return _fit_and_score(spark, tables_dir, Q3_SPEC, q3_features, pipelines.random_forest())


def podium_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees on training seasons, scored on the holdout."""
    return _fit_and_score(spark, tables_dir, PODIUM_SPEC, podium_features, pipelines.boosted_trees())


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance per input of the fitted podium model, one-hot slots summed per column."""
    train, _ = _split(_materialized(spark, podium_features(Tables(spark, tables_dir))), PODIUM_SPEC.label)
    model = pipelines.fit(train, PODIUM_SPEC, pipelines.boosted_trees())
    transformed = model.transform(pipelines.prepare(train, PODIUM_SPEC))
    return pipelines.importance_frame(spark, pipelines.grouped_importances(model, transformed, PODIUM_SPEC))


def _cv_rows(spark: SparkSession, results: list[tuple[dict, float]]) -> DataFrame:
    best = max(range(len(results)), key=lambda i: results[i][1])
    rows = [
        (int(p["maxDepth"]), int(p["maxIter"]), float(p["stepSize"]), m, i == best)
        for i, (p, m) in enumerate(results)
    ]
    return spark.createDataFrame(rows, "maxDepth INT, maxIter INT, stepSize DOUBLE, mean_auc DOUBLE, is_best BOOLEAN")


def podium_cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold, race-grouped grid search for the podium model; the refit best model is saved."""
    train, _ = _split(_materialized(spark, podium_features(Tables(spark, tables_dir))), PODIUM_SPEC.label)
    best, results = pipelines.cross_validate(train, PODIUM_SPEC, pipelines.boosted_trees(), PODIUM_GRID)
    best.write().overwrite().save(f"{run_folder(spark, 'podium_cv')}/model")
    return _cv_rows(spark, results)


def _auc(preds: DataFrame) -> float | None:
    return metrics.roc_auc(preds.withColumnRenamed("probability", "score")).first()["auc"]


def _holdout(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder).withColumnRenamed("probability", "score")


def fit_q3_models(spark: SparkSession, tables_dir: str) -> tuple[str, int, int]:
    """Fit both qualifying models and judge them on the holdout seasons.

    Writes the features, the models, their holdout predictions, precision and recall by threshold and
    the confusion matrices into one folder; returns it with the numbers of training and holdout rows.
    """
    out = run_folder(spark, "q3_models")
    write_table(q3_features(Tables(spark, tables_dir)), f"{out}/features")
    train, test = _split(spark.read.parquet(f"{out}/features"), Q3_SPEC.label)
    grids = {
        "logistic": (pipelines.logistic(), [{"regParam": r} for r in (0.01, 0.1)]),
        "random_forest": (pipelines.random_forest(), [{"maxDepth": d} for d in (4, 6)]),
    }
    for name, (clf, grid) in grids.items():
        model, _ = pipelines.cross_validate(train, Q3_SPEC, clf, grid)
        model.write().overwrite().save(f"{out}/{name}")
        write_table(pipelines.score(model, test, Q3_SPEC), f"{out}/predictions/model={name}")
        preds = _holdout(spark, f"{out}/predictions/model={name}")
        write_table(metrics.threshold_counts(preds), f"{out}/precision_recall/model={name}")
        write_table(metrics.confusion_matrix(preds), f"{out}/confusion_matrix/model={name}")
    return out, train.count(), test.count()


def q3_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, holdout, race-grouped CV, both classifiers fitted, saved and evaluated."""
    out, n_train, n_test = fit_q3_models(spark, tables_dir)
    rows = [(name, n_train, n_test, _auc(spark.read.parquet(f"{out}/predictions/model={name}"))) for name in ("logistic", "random_forest")]
    return spark.createDataFrame(rows, "model STRING, train_rows BIGINT, test_rows BIGINT, test_auc DOUBLE")


def q3_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of both qualifying models at every threshold on the holdout seasons."""
    out, _, _ = fit_q3_models(spark, tables_dir)
    columns = ["model", "threshold", "tp", "fp", "fn", "tn", "precision", "recall"]
    return spark.read.parquet(f"{out}/precision_recall").select(*columns)


def fit_podium_model(spark: SparkSession, tables_dir: str) -> tuple[str, int, int]:
    """Fit the podium model and judge it on the holdout seasons.

    Writes the features, the model, its holdout predictions, their calibration and the inputs' importances
    into one folder; returns it with the numbers of training and holdout rows.
    """
    out = run_folder(spark, "podium_models")
    write_table(podium_features(Tables(spark, tables_dir)), f"{out}/features")
    train, test = _split(spark.read.parquet(f"{out}/features"), PODIUM_SPEC.label)
    model, _ = pipelines.cross_validate(train, PODIUM_SPEC, pipelines.boosted_trees(), PODIUM_GRID)
    model.write().overwrite().save(f"{out}/model")
    write_table(pipelines.score(model, test, PODIUM_SPEC), f"{out}/predictions")
    write_table(metrics.calibration_curve(_holdout(spark, f"{out}/predictions")), f"{out}/calibration")
    transformed = model.transform(pipelines.prepare(train, PODIUM_SPEC))
    importances = pipelines.importance_frame(spark, pipelines.grouped_importances(model, transformed, PODIUM_SPEC))
    write_table(importances, f"{out}/feature_importance")
    return out, train.count(), test.count()


def podium_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, holdout, race-grouped CV for the boosted trees, refit, saved, evaluated."""
    out, n_train, n_test = fit_podium_model(spark, tables_dir)
    auc = _auc(spark.read.parquet(f"{out}/predictions"))
    return spark.createDataFrame([(n_train, n_test, auc)], "train_rows BIGINT, test_rows BIGINT, test_auc DOUBLE")


def podium_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed podium rate on the holdout seasons, in ten bins."""
    out, _, _ = fit_podium_model(spark, tables_dir)
    return spark.read.parquet(f"{out}/calibration")


def backtest_seasons(table: DataFrame, since: int) -> DataFrame:
    """Score each season from ``since`` on with a podium model fitted on earlier seasons only, and compare it with the grid.

    ``table`` is the podium feature table, read several times.
    """
    spark, spec = table.sparkSession, PODIUM_SPEC
    prepared = pipelines.prepare(table, spec).persist()
    seasons = {row.year: row for row in prepared.groupBy("year").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("podiums")).collect()}
    earlier = {y: [r for g, r in seasons.items() if g < y] for y in seasons}
    rows = [(y, sum(r.n for r in earlier[y]), s.n, int(s.podiums)) for y, s in seasons.items() if y >= since]
    inputs, out = pipelines.GroupedInputs.of(prepared, spec, "year"), run_folder(spark, "season_backtest")

    def score(year: int):
        def fit() -> None:
            known = inputs.assemble(prepared.filter(F.col("year") <= year), lambda g: g < year)
            model = pipelines.logistic().fit(known.filter(F.col("year") < year))
            scored = model.transform(known.filter(F.col("year") == year))
            write_table(scored.select("year", "label", vector_to_array("probability")[1].alias("score")), f"{out}/scored={year}")
        return fit

    fitted = {y: score(y) for y, n, *_ in rows if 0 < sum(r.podiums for r in earlier[y]) < n}
    run_concurrently(fitted, workers=8)
    prepared.unpersist()
    # A start from the pit lane (grid 0) comes last.
    slots = table.filter(F.col("year") >= since).select("year", F.col(spec.label).alias("label"), F.when(F.col("grid") > 0, -F.col("grid")).otherwise(-(10**6)).alias("score"))
    found = spark.createDataFrame(rows, "year INT, train_rows BIGINT, test_rows BIGINT, podiums BIGINT")
    scored = spark.read.parquet(*[f"{out}/scored={y}" for y in fitted]) if fitted else slots.limit(0)
    return (
        found.join(metrics.roc_auc_by(scored, "year").withColumnRenamed("auc", "model_auc"), "year", "left")
        .join(metrics.roc_auc_by(slots, "year").withColumnRenamed("auc", "grid_auc"), "year", "left")
    )


def season_backtest(spark: SparkSession, tables_dir: str, since: int = 2006) -> DataFrame:
    """Could the podium model have been trusted in each season, and does it beat the starting grid?"""
    return backtest_seasons(_materialized(spark, podium_features(Tables(spark, tables_dir))), since)
