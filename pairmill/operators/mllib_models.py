"""Build standard MLlib models from precomputed parameters.

PySpark has no Python constructors for this, so the JVM constructor calls are isolated here.
"""

from __future__ import annotations

from typing import TypeVar

import numpy as np
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.param import Params
from pyspark.ml.wrapper import JavaModel, JavaWrapper

M = TypeVar("M", bound=JavaModel)


def _build_model(
    model_type: type[M], param_source: Params, *constructor_args: object
) -> M:
    jvm_class = f"org.apache.spark.ml.classification.{model_type.__name__}"
    model = model_type(
        JavaWrapper._new_java_obj(jvm_class, param_source.uid, *constructor_args)
    )
    for param in param_source.params:
        if param_source.isSet(param):
            model.set(model.getParam(param.name), param_source.getOrDefault(param))
    return model


def with_coefficients(model: M, coefficients: np.ndarray) -> M:
    """Copy a binary linear model with new coefficients, preserving its intercept and params."""
    return _build_model(
        type(model), model, DenseVector(coefficients), float(model.intercept)
    )


def build_naive_bayes_model(
    log_prior: np.ndarray, log_theta: np.ndarray, smoothing: float
) -> NaiveBayesModel:
    """Build a multinomial model from log priors and a class-by-feature log likelihood matrix."""
    theta = DenseMatrix(*log_theta.shape, log_theta.ravel(), isTransposed=True)
    empty_variances = DenseMatrix(0, 0, [])
    estimator = NaiveBayes(smoothing=smoothing, modelType="multinomial")
    return _build_model(
        NaiveBayesModel, estimator, DenseVector(log_prior), theta, empty_variances
    )
