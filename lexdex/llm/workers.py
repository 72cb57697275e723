"""Python workers that run this package's functions."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession


def import_from_here(spark: SparkSession) -> None:
    """Let workers import the package from the folder the driver has it in, for a checkout that is not installed.

    On a cluster the package is installed on every machine, lies in a shared
    folder or comes with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in paths.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{paths}:{root}".strip(":")
