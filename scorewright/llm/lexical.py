"""Rank a full corpus against a set of query items with integer BM25, computed as tiled dense matrix products.

Items are processed in blocks of bounded size. One scan reduces each document to its frequencies of the block's terms,
from which Spark aggregates corpus statistics. Each task then multiplies tiles of item weights by tiles of document
impacts and keeps only the top k documents per item, so neither texts nor postings are shuffled and frequent terms do
not become hot keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, octet_length, zeroifnull

from scorewright.llm.arrays import (
    WORD_SLICE_BYTES,
    Batches,
    RaggedArray,
    release_memory,
    slice_by_bytes,
    use_small_batches,
)
from scorewright.llm.blocks import iter_query_blocks
from scorewright.llm.identity import deduplicate_by_key
from scorewright.llm.tiles import TopKScores, Postings, exact_inner_products
from scorewright.llm.words import hash_search_terms
from scorewright.operators.ranking import top_k
from scorewright.runtime import ScratchTables, stash

_POSTINGS_SCHEMA = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_BYTES_PER_HIT = 16


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and their total term count."""

    documents: int
    terms: int


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 with ``k1`` in tenths and ``b`` in percent, rounded down for identical scores across machines.

    A score is the sum of term weight times document impact over an item's terms, including repeated terms.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, doc_freqs: np.ndarray, corpus: CorpusStats) -> np.ndarray:
        """Return the inverse document frequency, in thousandths, for each document frequency."""
        ratios = (
            (2 * corpus.documents + 2) / (2 * doc_freq + 1)
            for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64
        )

    def impacts(
        self, term_freqs: RaggedArray, doc_lengths: np.ndarray, corpus: CorpusStats
    ) -> np.ndarray:
        """Return the saturated, length-normalised term frequencies, in millionths."""
        # Use Python integers: on a large corpus the product overflows 64 bits, although the quotient does not.
        relative_lengths = (
            doc_lengths.astype(object)
            * (self.b_percent * corpus.documents)
            // corpus.terms
        ).astype(np.int64)
        length_norm = self.k1_tenths * (100 - self.b_percent + relative_lengths)
        tf = term_freqs.values.astype(np.int64)
        return 1_000_000_000 * tf // (1000 * tf + length_norm.repeat(term_freqs.counts))


@dataclass(frozen=True)
class LexicalSearch:
    """Exact BM25 search for the top ``k`` documents per item.

    A block holds about ``block_bytes`` of items, counting both their texts and their hits. Blocks are collected and
    broadcast one at a time, and each requires a full corpus scan. The tile sizes bound per-task memory.
    """

    k: int = 10
    scoring: Bm25 = Bm25()
    block_bytes: int = 8 << 20
    tile_items: int = 128
    tile_docs: int = 512
    tile_terms: int = 1024

    def search(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``(item_id, rank, doc_id, score)`` for ``(doc_id, text)`` and ``(item_id, text)`` rows, best first.

        Only positive scores are returned, and ties go to the smaller ``doc_id``. Terms are runs of digits, letters and
        non-ASCII characters in the full text, with A-Z lowercased. A text that is null or has no terms matches nothing
        and is excluded from the corpus statistics. Rows with a null id are dropped, and duplicate ids are resolved by
        keeping the minimum text. Other columns are ignored. The result is empty if either input is empty.
        """
        use_small_batches(docs.sparkSession)
        texts = _deduplicate_texts(docs, "doc_id")
        queries = _deduplicate_texts(items, "item_id")
        item_bytes = (
            zeroifnull(octet_length("text")).cast("bigint") + self.k * _BYTES_PER_HIT
        )
        blocks = iter_query_blocks(queries, "item_id", item_bytes, self.block_bytes)
        return reduce(
            DataFrame.union, [self._search_block(texts, block) for block in blocks]
        )

    def _search_block(self, texts: DataFrame, items: pa.Table) -> DataFrame:
        broadcast = texts.sparkSession.sparkContext.broadcast
        terms, query_term_freqs = hash_search_terms(
            items["text"].combine_chunks()
        ).tally()
        vocabulary, term_ids = np.unique(terms.values, return_inverse=True)
        with ScratchTables(texts.sparkSession) as scratch:
            vocabulary_bc = broadcast(pd.Index(vocabulary))
            postings = scratch.stash(
                texts.mapInArrow(partial(_count_terms, vocabulary_bc), _POSTINGS_SCHEMA)
            )
            corpus = CorpusStats(
                *postings.agg(count("*"), zeroifnull(F.sum("length"))).first()
            )
            weights = (
                self.scoring.weights(_holders(postings, len(vocabulary)), corpus)[
                    term_ids
                ]
                * query_term_freqs
            )
            queries_bc = broadcast(
                (
                    np.asarray(items["item_id"]),
                    terms.counts,
                    term_ids.astype(np.int32),
                    weights,
                )
            )
            hits = postings.mapInArrow(
                partial(self._best_of_task, queries_bc, corpus), _HITS_SCHEMA
            )
            top_hits = stash(top_k(hits, "score", "doc_id", self.k, ["item_id"]))
        vocabulary_bc.destroy()
        queries_bc.destroy()
        return top_hits.select("item_id", "rank", "doc_id", "score")

    def _best_of_task(
        self, queries_bc: Broadcast, corpus: CorpusStats, batches: Batches
    ) -> Batches:
        item_tiles = [
            (items, TopKScores(len(items.ids), self.k))
            for items in self._item_tiles(*queries_bc.value)
        ]
        doc_tiles = (
            batch.slice(offset, self.tile_docs)
            for batch in batches
            for offset in range(0, len(batch), self.tile_docs)
        )
        for doc_tile in doc_tiles:
            impacts = self.scoring.impacts(
                _lists(doc_tile["counts"]), np.asarray(doc_tile["length"]), corpus
            )
            docs = Postings.of(
                np.asarray(doc_tile["doc_id"]), _lists(doc_tile["terms"]), impacts
            )
            for items, top_hits in item_tiles:
                top_hits.offer(
                    exact_inner_products(items, docs, self.tile_terms), docs.ids
                )
        for items, top_hits in item_tiles:
            hit_indices = np.nonzero(top_hits.scores)
            columns = [
                items.ids[hit_indices[0]],
                top_hits.ids[hit_indices],
                top_hits.scores[hit_indices],
            ]
            yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    def _item_tiles(
        self,
        item_ids: np.ndarray,
        terms_per_item: np.ndarray,
        term_ids: np.ndarray,
        weights: np.ndarray,
    ) -> list[Postings]:
        tiles = np.split(
            np.arange(len(item_ids)),
            range(self.tile_items, len(item_ids), self.tile_items),
        )
        by_item = RaggedArray(term_ids, terms_per_item), RaggedArray(
            weights, terms_per_item
        )
        return [
            Postings.of(
                item_ids[rows], by_item[0].take(rows), by_item[1].take(rows).values
            )
            for rows in tiles
        ]


def _deduplicate_texts(df: DataFrame, key: str) -> DataFrame:
    return deduplicate_by_key(df.select(col(key).cast("bigint"), "text"), key, "text")


def _count_terms(wanted: Broadcast, batches: Batches) -> Batches:
    """Yield each document's length and its frequencies of the ``wanted`` terms, skipping zero-length documents."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], WORD_SLICE_BYTES)
    ):
        terms = hash_search_terms(chunk["text"])
        term_ids = RaggedArray(
            wanted.value.get_indexer(terms.values).astype(np.int32), terms.counts
        )
        matched_terms, term_freqs = term_ids.where(term_ids.values >= 0).tally()
        columns = {
            "doc_id": chunk["doc_id"],
            "length": terms.counts.astype(np.int64),
            "terms": matched_terms.to_lists(),
            "counts": RaggedArray(
                term_freqs.astype(np.int32), matched_terms.counts
            ).to_lists(),
        }
        yield pa.record_batch(columns).filter(pa.array(terms.counts > 0))
    release_memory()


def _holders(postings: DataFrame, n_terms: int) -> np.ndarray:
    """Return the document frequency of each term in a block's vocabulary."""
    term_counts = (
        postings.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.zeros(n_terms, np.int64)
    doc_freqs[np.asarray(term_counts["term"])] = term_counts["count"]
    return doc_freqs


def _lists(list_array: pa.Array) -> RaggedArray:
    return RaggedArray(
        np.asarray(pc.list_flatten(list_array)),
        np.asarray(pc.list_value_length(list_array)),
    )
