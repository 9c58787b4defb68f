"""Fair prices of diamonds, each from a model that never saw the stone."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.diamonds import CATEGORIES, LABEL, MIN_LEAF_ROWS, NUMERIC, ROUNDS, SEED
from ledgerlens.session import scratch_path
from ledgerlens.sources import read_table
from ledgerlens.sources.tables import stored

# Each model is trained on all but one part of the diamonds, so more parts leave it more to learn from.
FOLDS = 4


def fold_of(index: Column, folds: int) -> Column:
    """Which model prices a diamond; its index alone decides."""
    return F.pmod(F.xxhash64(index.cast("bigint")), F.lit(folds)).cast("int")


def train_price_models(d: DataFrame, path: str, folds: int = FOLDS, rounds: int = ROUNDS) -> None:
    """Train a model for each fold on the priced diamonds of all other folds, and save them under ``path``.

    The models read raw columns. A fold whose others hold no priced diamond gets none.
    """
    priced = d.where(F.col(LABEL) > 0).withColumn("fold", fold_of(F.col("index"), folds))
    indexed = [f"{c}_idx" for c in CATEGORIES]
    steps = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=indexed, handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC + indexed, outputCol="features"),
        GBTRegressor(labelCol=LABEL, maxIter=rounds, seed=SEED, minInstancesPerNode=MIN_LEAF_ROWS)])
    rows = {r.fold: r["count"] for r in priced.groupBy("fold").count().collect()}
    saved = [fold for fold in range(folds) if sum(rows.values()) > rows.get(fold, 0)]
    for fold in saved:
        steps.fit(priced.where(F.col("fold") != fold)).save(f"{path}/model-{fold}")
    stored(d.sparkSession.createDataFrame([(folds, saved)], "folds INT, saved ARRAY<INT>"), f"{path}/folds")


def fair_prices(d: DataFrame, path: str) -> DataFrame:
    """Price diamonds with the models saved under ``path``, without training.

    Diamonds that were trained on get the model that never saw them; new stones may have categories that are unknown.
    Without a model for its fold a diamond's fair price is NULL. Columns: index, price, fair_price.
    """
    folds, saved = d.sparkSession.read.parquet(f"{path}/folds").first()
    stones = d.withColumn("fold", fold_of(F.col("index"), folds))
    priced = stones.where(~F.col("fold").isin(saved)).select("index", LABEL, F.lit(None).cast("double").alias("fair_price"))
    for fold in saved:
        found = PipelineModel.load(f"{path}/model-{fold}").transform(stones.where(F.col("fold") == fold))
        priced = priced.union(found.select("index", LABEL, "prediction"))
    return priced


def fair_price_errors(prices: DataFrame) -> DataFrame:
    """Errors over the priced diamonds, beside those of their mean price. Columns: diamonds, rmse, mean_price_rmse."""
    return prices.where(F.col(LABEL) > 0).agg(
        F.count(F.lit(1)).alias("diamonds"), F.sqrt(F.avg(F.pow(F.col("fair_price") - F.col(LABEL), 2))).alias("rmse"),
        F.stddev_pop(LABEL).alias("mean_price_rmse"))


def diamond_fair_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair prices of the ``diamond_prices`` of a data folder; models and errors are kept beside them."""
    d, path = read_table(spark, data_dir, "diamond_prices"), scratch_path(spark, "fair-prices")
    train_price_models(d, f"{path}/models")
    prices = stored(fair_prices(d, f"{path}/models"), f"{path}/prices")
    stored(fair_price_errors(prices), f"{path}/errors")
    return prices
