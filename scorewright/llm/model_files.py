"""Save and load language models, so that one training run on a large corpus can be reused to score later crawls.

A model folder contains three Parquet tables: ``counts``, which grows with the corpus and is never collected to the
driver, and ``leaves`` and ``weights``, whose sizes are bounded by the training settings. The ``model.json`` manifest is
written last and serves as the commit marker.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from scorewright.llm.arrays import binary_array, to_ragged_bytes, columns_to_numpy
from scorewright.llm.language_model import LanguageModel
from scorewright.llm.maxent import MaxentModel
from scorewright.llm.word_classes import WordClasses
from scorewright.sources import folders

_FORMAT_VERSION = 1
_MANIFEST_FILE = "model.json"
_STRIPE_BYTES = 1 << 14


def save_language_model(model: LanguageModel, folder: str) -> None:
    """Write ``model`` to a new or empty ``folder``. Nothing is overwritten, so readers never see a mix of two models."""
    spark = model.counts.sparkSession
    classes = model.maxent.classes
    weights = model.maxent.weights.astype("<f4")
    if folders.entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    leaves = {"word": classes.words.to_numpy(np.int64), "mass": classes.masses[:-1]}
    stripes = binary_array(
        weights, np.append(np.arange(0, weights.nbytes, _STRIPE_BYTES), weights.nbytes)
    )
    model.counts.write.parquet(f"{folder}/counts")
    _write_in_order(spark, pa.table(leaves), f"{folder}/leaves")
    _write_in_order(spark, pa.table({"stripe": stripes}), f"{folder}/weights")
    manifest = {
        "format": _FORMAT_VERSION,
        "train_tokens": model.train_tokens,
        "distinct_tokens": model.counts.count(),
        "smoothing": model.smoothing,
        "patterns": model.maxent.patterns,
        "shape": weights.shape,
        "stripes": len(stripes),
        "leaves": len(classes.words),
        "other_mass": float(classes.masses[-1]),
        "levels": int(np.diff(classes.bounds).max()),
    }
    folders.publish_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model in ``folder``, which gives the same scores as the saved one. Raises if any part is missing."""
    if not folders.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise FileNotFoundError(f"{folder} holds no finished language model")
    manifest = json.loads(folders.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
    if manifest["format"] != _FORMAT_VERSION:
        raise ValueError(
            f"the model in {folder} has format {manifest['format']}, not {_FORMAT_VERSION}"
        )
    counts = spark.read.schema("word bigint, count bigint").parquet(f"{folder}/counts")
    leaves = _read_in_order(spark, f"{folder}/leaves", "word bigint, mass double")
    stripes = _read_in_order(spark, f"{folder}/weights", "stripe binary")[
        "stripe"
    ].combine_chunks()
    if (counts.count(), len(leaves), len(stripes)) != (
        manifest["distinct_tokens"],
        manifest["leaves"],
        manifest["stripes"],
    ):
        raise ValueError(
            f"the tables in {folder} do not have the rows that {_MANIFEST_FILE} states"
        )
    weights = (
        to_ragged_bytes(stripes).values.view("<f4").reshape(manifest["shape"]).copy()
    )
    words, masses = columns_to_numpy(leaves, ["word", "mass"])
    classes = WordClasses.build(
        words, masses, manifest["other_mass"], weights.shape[-1], manifest["levels"]
    )
    maxent = MaxentModel(classes, tuple(map(tuple, manifest["patterns"])), weights)
    return LanguageModel(
        counts, manifest["train_tokens"], manifest["smoothing"], maxent
    )


def _write_in_order(spark: SparkSession, table: pa.Table, path: str) -> None:
    spark.createDataFrame(
        table.append_column("place", pa.array(np.arange(len(table))))
    ).write.parquet(path)


def _read_in_order(spark: SparkSession, path: str, schema: str) -> pa.Table:
    return (
        spark.read.schema(f"{schema}, place bigint")
        .parquet(path)
        .toArrow()
        .sort_by("place")
    )
