"""MLlib integration: feature assembly, model conversion and fitting with its iterative solver."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import replace
from posixpath import dirname

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, assert_true, concat, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from podiumfit.errors import ConfigurationError
from podiumfit.functions.names import column
from podiumfit.operators.cleaning import filter_complete_rows, is_complete
from podiumfit.regression.model import LinearModel, Settings
from podiumfit.regression.moments import Design, Moments
from podiumfit.sources import files
from podiumfit.sources.inline import inline_table


def assemble(
    df: DataFrame,
    features: Sequence[str],
    output: str = "features",
    *,
    strict: bool = False,
    vector: bool = False,
) -> DataFrame:
    """Assemble the feature columns, in order, into an array of doubles, or an MLlib vector if ``vector`` is set.

    Rows with a null, NaN or infinite feature are dropped, or fail the job if ``strict`` is set.
    """
    feature_array = array(*(column(name).cast("double") for name in features))
    if strict:
        error_message = concat(
            lit(f"A row lacks one of the features {list(features)}: "),
            feature_array.cast("string"),
        )
        complete_df = df.filter(
            assert_true(is_complete(df, features), error_message).isNull()
        )
    else:
        complete_df = filter_complete_rows(df, features)
    return complete_df.withColumn(
        output, array_to_vector(feature_array) if vector else feature_array
    )


def fit_with_mllib(
    train_df: DataFrame,
    design: Design,
    settings: Settings,
    max_iter: int = 100,
    tol: float = 1e-6,
) -> PipelineModel:
    """Fit with MLlib, for callers that need an iteration limit or a model that MLlib can save and serve."""
    assembler = VectorAssembler(inputCols=list(design.features), outputCol="features")
    estimator = LinearRegression(
        labelCol=design.label, maxIter=max_iter, tol=tol, **settings.params()
    )
    complete_df = filter_complete_rows(train_df, design.columns).select(
        *map(column, design.columns)
    )
    return PipelineModel([assembler, estimator.fit(assembler.transform(complete_df))])


def from_mllib(pipeline_model: PipelineModel) -> LinearModel:
    """Extract a :class:`LinearModel` from an MLlib pipeline that ends with an assembler and a linear regression."""
    assembler, regression = pipeline_model.stages[-2:]
    weights = tuple(regression.coefficients.toArray().tolist())
    return LinearModel(tuple(assembler.getInputCols()), weights, regression.intercept)


def to_mllib(spark: SparkSession, model: LinearModel) -> PipelineModel:
    """Convert a model to built-in MLlib stages that select its features by name and append ``prediction``."""
    assembler = VectorAssembler(inputCols=list(model.features), outputCol="features")
    # PySpark has no constructor for a model with given weights, and refitting would not reproduce them exactly.
    constructor = getattr(
        spark._jvm, "org.apache.spark.ml.regression.LinearRegressionModel"
    )
    weights = _py2java(spark.sparkContext, Vectors.dense(model.weights))
    uid = LinearRegression().uid
    regression = LinearRegressionModel(
        constructor(uid, weights, float(model.intercept))
    )._resetUid(uid)
    return PipelineModel([assembler, regression])


def export_model(spark: SparkSession, model: LinearModel, path: str) -> PipelineModel:
    """Save a model so that ``PipelineModel.load`` can read it without this library, and return it reloaded.

    The write is atomic. An existing directory is not overwritten and must contain an identical model.
    """
    if not files.exists(spark, path):
        staging_path = f"{dirname(path)}/_staged/{uuid.uuid4().hex}"
        to_mllib(spark, model).save(staging_path)
        files.move(spark, staging_path, path)
    loaded_model = PipelineModel.load(path)
    if from_mllib(loaded_model) != model:
        raise ConfigurationError(
            f"{path} holds a different model; choose a new output."
        )
    return loaded_model


def _build_sigma_points(moments: Moments) -> np.ndarray:
    """Build a few rows with zero mean and the given covariance (the sigma points of Julier and Uhlmann, 1997)."""
    scale = np.where(moments.std > 0, moments.std, 1.0)
    eigenvalues, eigenvectors = np.linalg.eigh(moments.cov / np.outer(scale, scale))
    offsets = (
        eigenvectors * np.sqrt(len(scale) * np.maximum(eigenvalues, 0))
    ).T * moments.std
    return np.vstack([offsets, -offsets])


def fit_with_max_iter(
    spark: SparkSession, train: Moments, settings: Settings, max_iter: int
) -> tuple[LinearModel, int]:
    """Run MLlib's solver for at most ``max_iter`` iterations and return the model and the iteration count.

    The solver depends on the data only through its moments, so it runs on a few synthetic rows with the
    same moments, avoiding two more table scans. When there is an intercept to absorb the shift, the features
    are centred, because MLlib's own sums would lose the variance of large IDs to rounding.
    """
    shift = np.append(train.mean[:-1] * settings.fit_intercept, 0)
    schema = StructType(
        [StructField(name, DoubleType()) for name in train.design.columns]
    )
    sigma_points_df = inline_table(
        spark, _build_sigma_points(train) + (train.mean - shift), schema
    ).coalesce(1)
    pipeline_model = fit_with_mllib(sigma_points_df, train.design, settings, max_iter)
    model = from_mllib(pipeline_model)
    intercept = model.intercept - float(shift[:-1] @ model.weights)
    return (
        replace(model, intercept=intercept),
        pipeline_model.stages[-1].summary.totalIterations,
    )
