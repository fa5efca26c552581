"""Locate tokenizer vocabulary files and broadcast them to executors."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession

from rowyard.files import Folder

MAX_VOCABULARY_BYTES = 64 << 20


def installed_vocabulary(name: str) -> str:
    """Return the URI of a file in the local ``TOKENIZER_DIR`` directory."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def broadcast_vocabulary(spark: SparkSession, location: str) -> Broadcast[str]:
    """Broadcast a file from any Spark-readable file system, so executors need no local copy."""
    parent, name = os.path.split(location)
    folder = Folder(spark, parent or ".")
    if folder.size_bytes(name) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{location} is too large to be a tokenizer's vocabulary.")
    return spark.sparkContext.broadcast(folder.read_text(name))
