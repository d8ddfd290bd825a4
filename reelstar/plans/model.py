"""A rating model: predict a title's average rating from what is known before rating.

Features use only the title type, its genres, runtime and start year (never votes
or the rating). Training and scoring are Spark ML pipeline stages, so feature
encoding and fitting are distributed like any other job. The model is a
regularised linear regression whose penalty is chosen by k-fold cross-validation
on the training titles only; with weak features the chosen penalty shrinks the
predictions toward the training mean instead of fitting noise.
Held-out titles are those whose key digits, read as a number, are divisible by 5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (
    CountVectorizer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["type_vector", "genre_vector", "runtime", "runtime_known", "year"]
PENALTIES = [0.001, 0.01, 0.1, 1.0, 10.0]


def examples(wh) -> DataFrame:
    """One row per rated title with its features, label and split."""
    genres = wh.title_genres.groupBy("tconst").agg(F.collect_set("genreName").alias("genres"))
    rows = (
        wh.fact_title_performance.filter(F.col("averageRating").isNotNull())
        .join(wh.dim_title.select("tconst", "titleType", "runtimeMinutes"), "tconst")
        .join(genres, "tconst", "left")
    )
    digits = F.regexp_replace("tconst", "[^0-9]", "")
    held_out = (F.pmod(F.coalesce(digits.try_cast("decimal(38,0)"), F.lit(1)), F.lit(5)) == 0)
    return rows.select(
        "tconst",
        F.coalesce("titleType", F.lit("unknown")).alias("titleType"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce(F.col("runtimeMinutes").cast("double"), F.lit(0.0)).alias("runtime"),
        F.col("runtimeMinutes").isNotNull().cast("double").alias("runtime_known"),
        F.col("startYear").cast("double").alias("year"),
        F.col("averageRating").cast("double").alias("label"),
        F.when(held_out, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def pipeline() -> tuple[Pipeline, LinearRegression]:
    regression = LinearRegression(featuresCol="features", labelCol="label", elasticNetParam=0.0)
    stages = [
        StringIndexer(inputCol="titleType", outputCol="type_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_index"], outputCols=["type_vector"], handleInvalid="keep"),
        CountVectorizer(inputCol="genres", outputCol="genre_vector", binary=True, minDF=1.0),
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        regression,
    ]
    return Pipeline(stages=stages), regression


def train(data: DataFrame, folds: int = 3, seed: int = 7) -> PipelineModel:
    """Fit on the training split; the penalty is chosen by cross-validation within it."""
    pipe, regression = pipeline()
    grid = ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build()
    search = CrossValidator(
        estimator=pipe, estimatorParamMaps=grid, numFolds=folds, seed=seed,
        evaluator=RegressionEvaluator(labelCol="label", metricName="rmse"),
    )
    return search.fit(data.filter(F.col("split") == "train")).bestModel


def evaluate(model: PipelineModel, data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-split error report, held-out predictions)."""
    # The baseline is one number, the training mean, read back as a literal.
    train_mean = data.filter(F.col("split") == "train").agg(F.avg("label")).first()[0]
    scored = model.transform(data).select("tconst", "split", "label", "prediction")
    scored = scored.withColumn("_mean", F.lit(train_mean).cast("double"))
    report = scored.groupBy("split").agg(
        F.count(F.lit(1)).cast("bigint").alias("examples"),
        F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("_mean") - F.col("label")) ** 2)).alias("baseline_rmse"),
    )
    predictions = scored.filter(F.col("split") == "test").select("tconst", "label", "prediction")
    return report, predictions
