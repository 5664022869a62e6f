"""Hadoop FileSystem helpers that work with any path Spark can access."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents; do nothing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return paths matching a glob such as ``day=*/load=*``, relative to ``base_dir``."""
    escaped_dir = re.sub(r"[*?{}\[\]\\]", r"\\\g<0>", base_dir)
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    matches = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches]


def delete(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
