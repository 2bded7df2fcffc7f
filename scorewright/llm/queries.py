"""Queries that run each operator with its production settings on a full table from an input directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from scorewright.llm.fingerprints import EditDistanceJoin
from scorewright.llm.jaccard import JaccardJoin
from scorewright.llm.labelled import held_out
from scorewright.llm.language_model import MaxentTrainer
from scorewright.llm.lexical import LexicalSearch
from scorewright.llm.mixing import Mixture, TemperedTarget, with_tokens_and_topic
from scorewright.llm.negatives import NegativeMiner
from scorewright.llm.neighbours import CurveSearch
from scorewright.llm.packing import (
    SequenceCapacity,
    split_into_pieces,
    pack_pieces,
    pack_and_assemble,
)
from scorewright.llm.quality import QualityModel
from scorewright.llm.quotations import build_conversations, link_replies
from scorewright.llm.token_files import read_token_files, write_token_files
from scorewright.llm.tokens import SharedTokenizer
from scorewright.llm.toxicity import FtrlTrainer, ToxicityModel
from scorewright.llm.warc import (
    CrawlConfig,
    extract_page_id,
    read_warc_chunks,
    summarise_records,
    write_warc,
)
from scorewright.runtime import new_scratch_path
from scorewright.sources.tables import Tables

END_ID = 2
SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024)
# Long sequences of short pieces. The attention budget averages 480 per token, so four full-length pieces exceed it.
LIMITED_SEQUENCE = SequenceCapacity(tokens=2048, documents=8, attention=2048 * 480)
LIMITED_PIECE = SequenceCapacity(tokens=512)
# Pieces that include their token ids are packed in smaller shards, of at most 80 MB.
PIECES_PER_SHARD_WITH_IDS = 20_000
NUM_TOPICS = 8
MIXTURE = Mixture(
    {
        "topic": TemperedTarget(0.7),
        "lang": TemperedTarget(0.7),
        "source": TemperedTarget(0.7),
    },
    token_share=0.5,
)
QUERY_ID_MODULUS = 20
ANCHOR_ID_MODULUS = 100

# Score thresholds for classifying a document as toxic or high quality, and each model's holdout as (folds, fold).
TOXIC_FROM, TOXICITY_HOLDOUT = 0.7, (3, 1)
GOOD_FROM, QUALITY_HOLDOUT = 0.3, (5, 0)
LANGUAGE_HOLDOUT = (7, 2)


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary under the ``TOKENIZER_DIR`` environment variable's directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_corpus_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> SharedTokenizer:
    """Load the given or default tokenizer, configured to append ``END_ID`` to every document."""
    return SharedTokenizer(spark, tokenizer_file or default_tokenizer_path(), END_ID)


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding itself."""
    embeddings = Tables(spark, input_dir).read("embeddings")
    return CurveSearch(k=20).search(
        embeddings, embeddings.where(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def packing_plan(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return the placement of each piece of ``docs`` in 1,024-token sequences, with a CRC-32 checksum of its ids."""
    pieces = split_into_pieces(
        docs,
        load_corpus_tokenizer(docs.sparkSession, tokenizer_file),
        SEQUENCE_CAPACITY,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def packed_documents(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(Tables(spark, input_dir).read("documents"), tokenizer_file)


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return a :func:`packing_plan` that retains each piece's ``ids``, so the sequences can be assembled from it."""
    pieces = split_into_pieces(
        docs,
        load_corpus_tokenizer(docs.sparkSession, tokenizer_file),
        SEQUENCE_CAPACITY,
    )
    packed_df = pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")),
        SEQUENCE_CAPACITY,
        PIECES_PER_SHARD_WITH_IDS,
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


def packed_sequences(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences within ``LIMITED_SEQUENCE``, reporting usage of its three limits."""
    docs = Tables(spark, input_dir).read("documents")
    pieces = split_into_pieces(
        docs, load_corpus_tokenizer(spark, tokenizer_file), LIMITED_PIECE
    )
    return pack_and_assemble(
        pieces, LIMITED_SEQUENCE, PIECES_PER_SHARD_WITH_IDS
    ).selectExpr(
        "sequence_id",
        "aggregate(lengths, 0L, (total, n) -> total + n) AS n_tokens",
        "size(lengths) AS n_pieces",
        "aggregate(lengths, 0L, (total, n) -> total + n * n) AS attention_cost",
        "doc_ids",
        "lengths",
        "ids",
    )


def shingle_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.9."""
    return JaccardJoin(words=3, percent=90).groups(
        Tables(spark, input_dir).read("documents")
    )


def mixed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample documents totalling half the tokens, upweighting underrepresented sources, languages and topics."""
    sampled_df = MIXTURE.sample(
        with_tokens_and_topic(Tables(spark, input_dir).read("documents"), NUM_TOPICS)
    )
    return sampled_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability"
    )


def token_file_roundtrip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token files, then read back each document's offset, length and CRC-32."""
    output_path = output_dir or new_scratch_path(spark, "tokens")
    write_token_files(
        Tables(spark, input_dir).read("documents"),
        output_path,
        load_corpus_tokenizer(spark, tokenizer_file),
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def warc_roundtrip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crawl_date: str = "2020-01-01T00:00:00Z",
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read back each page's record metadata."""
    output_path = output_dir or new_scratch_path(spark, "warc")
    write_warc(
        Tables(spark, input_dir).read("pages"),
        output_path,
        CrawlConfig("pages", crawl_date),
    )
    return summarise_records(read_warc_chunks(spark, output_path)).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
        "digest_ok",
    )


def edit_distance_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose edit distance is at most 10% of the longer text's length."""
    return EditDistanceJoin().groups(Tables(spark, input_dir).read("documents"))


def toxicity_model(tables: Tables) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    return FtrlTrainer().fit(
        tables.read("documents"),
        tables.read("labels").where(~held_out(*TOXICITY_HOLDOUT)),
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    tables = Tables(spark, input_dir)
    return _score_documents(
        tables.read("documents"),
        toxicity_model(tables).score(),
        TOXIC_FROM,
        TOXICITY_HOLDOUT,
    )


def quality_model(tables: Tables) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    return QualityModel.fit(
        tables.read("documents"),
        tables.read("labels").where(~held_out(*QUALITY_HOLDOUT)),
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of being high quality."""
    tables = Tables(spark, input_dir)
    return _score_documents(
        tables.read("documents"),
        quality_model(tables).score(),
        GOOD_FROM,
        QUALITY_HOLDOUT,
    )


def reply_threads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all conversations as threads in reply order, with quoted text removed."""
    return build_conversations(
        link_replies(Tables(spark, input_dir).read("conversations"))
    )


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram baseline and the model, both fitted without the holdout."""
    docs = Tables(spark, input_dir).read("documents")
    is_held_out = held_out(*LANGUAGE_HOLDOUT)
    model = MaxentTrainer().fit(docs.where(~is_held_out))
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def lexical_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    tables = Tables(spark, input_dir)
    return LexicalSearch(k=10).search(
        tables.read("documents"), tables.read("benchmark")
    )


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine five hard negatives for each of the top five positives of every embedding whose id is divisible by 100."""
    return NegativeMiner().mine(
        embeddings, embeddings.where(col("vec_id") % ANCHOR_ID_MODULUS == 0)
    )


def hard_negatives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run :func:`mine_hard_negatives` on all embeddings."""
    return mine_hard_negatives(Tables(spark, input_dir).read("embeddings"))


def _score_documents(
    docs: DataFrame, score: Column, threshold: float, holdout: tuple[int, int]
) -> DataFrame:
    scored_df = docs.select(
        "doc_id", held_out(*holdout).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
