"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes a session, the previous stage's output, and the input directory, whose labelled documents are
used to train the two classifiers. All stages but the last return input rows with the schema unchanged, including
any extra columns, and empty input gives empty output. Texts are never truncated. Given a ``journal``, a stage
saves its fitted classifier there and reloads it on later runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from scorewright.llm.jaccard import JaccardJoin
from scorewright.llm.mixing import with_tokens_and_topic
from scorewright.llm.quality import QualityModel
from scorewright.llm.queries import (
    GOOD_FROM,
    MIXTURE,
    NUM_TOPICS,
    TOXIC_FROM,
    packed_pieces,
    quality_model,
    toxicity_model,
)
from scorewright.llm.token_files import read_token_files, write_sequence_files
from scorewright.llm.toxicity import ToxicityModel
from scorewright.sources.journal import Journal, fingerprint
from scorewright.sources.outputs import Output
from scorewright.sources.tables import Tables

Classifier = ToxicityModel | QualityModel


def drop_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, journal: Journal | None = None
) -> DataFrame:
    """Drop rows classified as toxic. Rows are scored independently, and null text is treated as empty."""
    return docs.where(
        _load_or_fit_classifier(
            ToxicityModel, toxicity_model, Tables(spark, sf_dir), journal
        ).score()
        < TOXIC_FROM
    )


def drop_low_quality(
    spark: SparkSession, docs: DataFrame, sf_dir: str, journal: Journal | None = None
) -> DataFrame:
    """Drop rows classified as low quality. Rows are scored independently, and null text is treated as empty."""
    return docs.where(
        _load_or_fit_classifier(
            QualityModel, quality_model, Tables(spark, sf_dir), journal
        ).score()
        >= GOOD_FROM
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping each cluster's smallest id.

    Texts with no words never match and are kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return JaccardJoin(words=5, percent=80).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target source, language and topic mix. Null is its own category; texts with no words are dropped."""
    nested_df = docs.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    return MIXTURE.sample(with_tokens_and_topic(nested_df, NUM_TOPICS)).select(
        "document.*"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks and their token ids into 1,024-token sequences. Null or empty text yields only the end token."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write the sequences as token files, and return the packed chunks.

    Each stage's output is checkpointed as Parquet under the stage name. Rerunning on the output directory of an
    interrupted run skips completed stages and reuses saved classifiers, unless the input files have changed.
    """
    output = Output(spark, output_dir)
    tables = Tables(spark, sf_dir)
    journal = Journal(output)
    docs = tables.read("documents")
    upstream_version = _fingerprint_input_files(tables)

    def write_stage(
        name: str, stage: Callable[..., DataFrame], input_df: DataFrame
    ) -> None:
        stage_kwargs = (
            {"journal": journal} if stage in (drop_toxic, drop_low_quality) else {}
        )
        output.table(name, stage(spark, input_df, sf_dir, **stage_kwargs))

    for name, stage in STAGES:
        upstream_version = journal.refresh(
            name, upstream_version, partial(write_stage, name, stage, docs)
        )
        docs = spark.read.parquet(output.path(name))
    journal.once(
        {"sequences": upstream_version}, partial(_write_sequences, docs, output)
    )
    return docs


def read_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``sequence_id``, ``start``, ``n_tokens`` and ``ids`` from the last completed :func:`run`'s token files."""
    output = Output(spark, output_dir)
    if not (entries := Journal(output).having("sequences")):
        raise ValueError(f"{output_dir} holds no finished run")
    sequences_dir = output.path(max(entries, key=lambda entry: entry.run).result)
    return read_token_files(spark, sequences_dir).withColumnRenamed(
        "doc_id", "sequence_id"
    )


def _fingerprint_input_files(tables: Tables) -> list[str]:
    """Fingerprint the input files by name, size and modification time, without reading any document text."""
    metadata_cols = [
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    ]
    return [
        fingerprint(tables.read(table).select(metadata_cols))
        for table in ("documents", "labels")
    ]


def _load_or_fit_classifier(
    kind: type[Classifier],
    fit: Callable[[Tables], Classifier],
    tables: Tables,
    journal: Journal | None,
) -> Classifier:
    if journal is None:
        return fit(tables)
    task_key = {"classifier": kind.__name__, "input": _fingerprint_input_files(tables)}
    return kind.from_record(
        journal.once(task_key, lambda: fit(tables).to_record()).result
    )


def _write_sequences(pieces: DataFrame, output: Output) -> str:
    """Write sequences to a unique directory, so partial output from an interrupted run is never read."""
    relative_path = f"sequences/{uuid.uuid4().hex}"
    write_sequence_files(pieces, output.path(relative_path))
    return relative_path
