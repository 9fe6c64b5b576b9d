"""Saving and loading trained risk models.

A registered model is a folder: one sub-folder per fold holding the table of
tree nodes (earlier weighted forests: an MLlib pipeline) and the calibrator, and
``manifest`` holding one JSON line with the calibration method, ordered feature
list, fold count and fills.
Everything is written through Spark, so the folder may live on any file system
the cluster reads.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import SparkSession
