"""Learned reports: booster landing outcomes and launch outcomes, trained with Spark ML.

Features are built with DataFrame joins and aggregations (a launch's cores are aggregated per
launch before the join), and both models train and score as distributed Spark ML pipelines.

Both are regularised logistic regressions over one-hot categories and scaled numbers: landing
outcomes are mostly explained by how the launch itself went and by its era, and a tree ensemble
over every column fitted noise and scored lower on held-out rows. Launch outcomes use rocket,
pad, year and the flight and landing history of the launch's cores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.json_values import json_array_length
from skyledger.operators.timeline import running_total
from skyledger.session import fresh_dir, scratch_root
from skyledger.sources import read_table

def _pipeline(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    """One-hot categories plus standardised numbers into an L2-regularised logistic regression."""
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"))
    inputs = [f"{c}_oh" for c in categorical]
    if numeric:
        stages.append(VectorAssembler(inputCols=numeric, outputCol="_numeric", handleInvalid="keep"))
        stages.append(StandardScaler(inputCol="_numeric", outputCol="_scaled"))
        inputs.append("_scaled")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(LogisticRegression(labelCol=label, featuresCol="features", regParam=0.1, maxIter=30))
    return Pipeline(stages=stages)


def _fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The trained pipeline, with its regression read back from the shared scratch folder.

    A freshly trained regression holds its training summary, and with it the session, which cannot be
    sent to tasks once a row count was observed in it. A stored model has no summary."""
    *features, regression = pipeline.fit(rows).stages
    path = fresh_dir(rows.sparkSession, "model")
    regression.save(path)
    return PipelineModel([*features, LogisticRegressionModel.load(path)])


def _probability() -> F.Column:
    """The predicted probability of the positive class."""
    return vector_to_array(F.col("probability"))[1]


# Landing outcomes ---------------------------------------------------------------------------------

def landing_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempted landings with their launch's features and ``label`` (NULL when the outcome is
    unknown): the launch outcome (0, 1 or unknown), its launch year and its failure records."""
    cores = read_table(spark, tables_dir, "launch_cores").where(F.col("landing_attempt") == 1)
    launches = read_table(spark, tables_dir, "launches").select(
        F.col("id").alias("launch_id"), "year", F.col("success").alias("launch_success"),
        json_array_length(F.col("failures_json")).alias("failures"))
    rows = cores.join(launches, "launch_id", "left")
    return rows.select(
        "id", F.coalesce(F.col("launch_success").cast("string"), F.lit("unknown")).alias("launch_success"),
        F.coalesce(F.col("year").cast("string"), F.lit("unknown")).alias("year"),
        F.coalesce(F.col("failures"), F.lit(0)).cast("double").alias("failures"),
        F.col("landing_success").cast("double").alias("label"))


def _landing_model(labelled: DataFrame):
    return _fitted(_pipeline(["launch_success", "year"], ["failures"], "label"), labelled)


def landing_success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of a successful landing for every attempted landing whose outcome is unknown,
    from a model trained on all attempted landings with a known outcome."""
    # Checkpointed once: every pipeline stage and optimiser pass then reads stored features
    # instead of re-running the joins that build them.
    scratch_root(spark)
    rows = landing_attempts(spark, tables_dir).checkpoint()
    labelled = rows.where(F.col("label").isin(0.0, 1.0))
    model = _landing_model(labelled)
    scored = model.transform(rows.where(F.col("label").isNull()))
    return scored.select("id", _probability().alias("p_landing"))


def landing_model_holdout_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of the landing model: trained without the labelled rows whose id is divisible by 5,
    its ROC AUC on exactly those rows. Every labelled row is used, for training or for the
    evaluation. One row: ``auc``, ``train_rows``, ``test_rows``."""
    scratch_root(spark)
    labelled = landing_attempts(spark, tables_dir).where(F.col("label").isin(0.0, 1.0)).checkpoint()
    held = (F.col("id") % 5) == 0
    train, test = labelled.where(~held), labelled.where(held)
    model = _landing_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
        model.transform(test))
    return spark.createDataFrame([(float(auc), train.count(), test.count())],
                                 "auc double, train_rows bigint, test_rows bigint")


# Launch outcomes ----------------------------------------------------------------------------------

OUTCOME_CATEGORICAL = ["rocket", "launchpad", "year_label"]
OUTCOME_NUMERIC = ["month", "cores", "max_core_flight", "reused_cores",
                   "core_prior_flights", "core_prior_landing_rate"]


def _held_out() -> F.Column:
    """Launches that a quality report keeps from the training."""
    return F.coalesce(F.col("flight_number") % 5 == 0, F.lit(False))


def launch_features(spark: SparkSession, tables_dir: str, hide_held_out: bool = False) -> DataFrame:
    """Per launch: rocket, pad, date and the history of its cores.

    Rockets that the registry does not know share one category. With ``hide_held_out`` the landings
    of held-out launches are left out of the history.

    Core history is taken per core up to (not including) this launch's date: earlier flights and
    the share of earlier attempted landings that succeeded; then averaged over the launch's cores.
    """
    launches = read_table(spark, tables_dir, "launches")
    cores = read_table(spark, tables_dir, "launch_cores")
    hidden = _held_out() if hide_held_out else F.lit(False)
    times = launches.select(F.col("id").alias("launch_id"), "date_unix", hidden.alias("_hidden"))
    known_rockets = (read_table(spark, tables_dir, "rockets").where(F.col("id").isNotNull())
                     .select(F.col("id").alias("rocket"), F.lit(True).alias("_known")).distinct())
    flights = cores.join(times, "launch_id", "left")
    # Earlier flights and landings of the same core, from skew-safe running totals over each
    # core's dated flights in time order.
    attempt = F.coalesce((F.col("landing_attempt") == 1) & ~F.col("_hidden"), F.lit(False)).cast("long")
    dated = (flights.where(F.col("core_id").isNotNull() & F.col("date_unix").isNotNull())
             .select("launch_id", "core_id", "date_unix", F.lit(1).cast("long").alias("_one"),
                     attempt.alias("_att"),
                     (attempt * F.coalesce(F.col("landing_success"), F.lit(0))).cast("long").alias("_ok")))
    totals = running_total(dated, "core_id", ["date_unix", "launch_id"], ["_one", "_att", "_ok"],
                           ["_n", "_att_n", "_ok_n"], bucket_col="date_unix")
    history = totals.select(
        "launch_id", (F.col("_n") - 1).alias("prior"),
        F.try_divide(F.col("_ok_n") - F.col("_ok"), F.col("_att_n") - F.col("_att")).alias("prior_rate"))
    per_launch_hist = history.groupBy("launch_id").agg(
        F.avg("prior").alias("core_prior_flights"),
        F.avg("prior_rate").alias("core_prior_landing_rate"))
    per_launch = cores.groupBy("launch_id").agg(
        F.count(F.lit(1)).alias("cores"), F.max("flight").alias("max_core_flight"),
        F.sum("reused").alias("reused_cores"))
    rows = (launches.select(F.col("id").alias("launch_id"), "name", "rocket", "launchpad", "year",
                            "month", "date_unix", "upcoming", "success", _held_out().alias("held_out"))
            .join(known_rockets, "rocket", "left")
            .join(per_launch, "launch_id", "left").join(per_launch_hist, "launch_id", "left"))
    numeric = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in OUTCOME_NUMERIC]
    return rows.select(
        "launch_id", "name", "date_unix", "upcoming", "held_out",
        F.when(F.col("_known"), F.col("rocket")).otherwise("unknown").alias("rocket"),
        F.coalesce(F.col("launchpad"), F.lit("unknown")).alias("launchpad"),
        F.coalesce(F.col("year").cast("string"), F.lit("unknown")).alias("year_label"), *numeric,
        F.col("success").cast("double").alias("label"))


def launch_outcome_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each upcoming launch succeeds, from a model trained on completed launches
    (rocket, pad, date and the flight and landing history of the launch's cores)."""
    scratch_root(spark)
    rows = launch_features(spark, tables_dir).checkpoint()
    trained = rows.where((F.col("upcoming") == 0) & F.col("label").isin(0.0, 1.0))
    model = _fitted(_pipeline(OUTCOME_CATEGORICAL, OUTCOME_NUMERIC, "label"), trained)
    scored = model.transform(rows.where(F.col("upcoming") == 1))
    return scored.select("launch_id", "name", "date_unix", _probability().alias("p_success"))


def launch_outcome_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the launch outcome model tells failures from successes among completed launches
    that it was not trained on: those whose flight number is divisible by 5."""
    scratch_root(spark)
    rows = launch_features(spark, tables_dir, hide_held_out=True).where(
        (F.col("upcoming") == 0) & F.col("label").isin(0.0, 1.0)).checkpoint()
    train, test = rows.where(~F.col("held_out")), rows.where("held_out")
    counts = rows.agg(F.count_if(~F.col("held_out")).alias("train"), F.count_if("held_out").alias("test"),
                      F.count_if(F.col("held_out") & (F.col("label") == 0)).alias("failures")).first()
    auc = None
    if counts.train and 0 < counts.failures < counts.test:
        model = _fitted(_pipeline(OUTCOME_CATEGORICAL, OUTCOME_NUMERIC, "label"), train)
        auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", numBins=0).evaluate(
            model.transform(test))
    return spark.createDataFrame(
        [(counts.train, counts.test, counts.failures, auc)],
        "training_rows bigint, held_out_rows bigint, held_out_failures bigint, auc double")


def landing_model_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing model's held-out ROC AUC with its training and evaluation row counts."""
    return landing_model_holdout_auc(spark, tables_dir)
