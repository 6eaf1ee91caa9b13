"""Top-k BM25 retrieval that indexes the query items instead of the corpus.

The corpus is never indexed or shuffled. An inverted index of the items' terms is broadcast, each
task scores its documents' term frequencies against it, and a bounded heap per item tracks the
task's top documents. Only those heaps are merged.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    translate,
    xxhash64,
)

from tagflow.llm.batches import (
    DEFAULT_SLICE_SIZE,
    split_bytes,
    flatten_bytes,
    slice_batches,
    map_batches,
    lengths_to_offsets,
    ranges,
    to_valid_utf8,
)
from tagflow.operators.skew import salted_join, top_per_group
from tagflow.sources.scratch import (
    ScratchTable,
    materialize,
    read_scratch_tables,
    write_scratch,
)

# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX_BYTES = 16 * 1024 * 1024

_POSTING_BYTES = 32
_CELLS_AT_ONCE = 1_000_000
_HEAPS_PER_MERGE = 1_024
_NO_ID = np.iinfo(np.int64).min
# Byte lookup table that lowercases term bytes and maps all other bytes to a space.
_FOLDED = np.array(
    [
        bytes([byte]).lower()[0] if re.match(TERM, chr(byte)) else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)

# Pairs of a document batch (without the text column) and its document-by-item score matrix.
_ScoredBatches = Iterator[tuple[pa.RecordBatch, np.ndarray]]


@dataclass(frozen=True)
class Bm25:
    """BM25 in fixed-point integer arithmetic, so scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def weights(self, holders: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's IDF, scaled by 1,000, from the document frequencies in `holders`."""
        idfs = (
            math.log((2 * documents + 2) / (2 * doc_freq + 1))
            for doc_freq in holders.tolist()
        )
        return np.array([math.floor(1000 * idf) for idf in idfs], np.int64)

    def lengths(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return each document's length normalization, `1 - b + b * dl / avgdl`, in percent."""
        scaled_lengths = [
            self.b_percent * length * documents // terms
            for length in doc_lengths.tolist()
        ]
        return 100 - self.b_percent + np.array(scaled_lengths, np.int64)

    def gains(self, term_freqs: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency component of the score, scaled by 1,000,000."""
        return (
            1_000_000_000
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * length_norms)
        )


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms, preserving order and duplicates. Only A-Z are lowercased."""
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowered, lit(TERM), 0)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    *,
    index_bytes: int = INDEX_BYTES,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the top `k` documents per item as item id, 1-based `rank`, document id and `score`.

    Texts are not truncated, and statistics are computed over the full corpus. Items are searched
    in blocks whose index fits within `index_bytes`. The corpus is scanned once per block, plus once
    per `index_bytes` of distinct terms to compute the statistics. An item whose terms exceed the
    limit is split across blocks and its partial scores are summed. Raises `ValueError` if a single
    term exceeds the limit.

    Only positive scores are returned, so null and empty texts never match, and empty input
    produces no rows. Ties are broken by integer document id, nulls first. Duplicate documents are
    counted separately. Rows that share an item id, including null, form one item with the terms
    of their distinct texts. Other columns are not read.
    """
    if k < 1:
        raise ValueError("k must be positive")
    corpus = docs.select(col(id_column).cast("long"), to_valid_utf8(text_column)).toDF(
        "doc", "text"
    )
    queries = (
        items.select(col(item_column), to_valid_utf8(text_column))
        .toDF("item", "text")
        .distinct()
    )
    query_terms = queries.select(
        "item", explode(extract_terms(col("text"))).alias("term")
    )
    postings = materialize(
        query_terms.groupBy("item", "term").agg(count("*").alias("repeats"))
    )
    whole_item_blocks, split_item_blocks = _build_index_blocks(postings, index_bytes)
    emit_fn = partial(_emit_top_k, k=k)
    merge_fn = partial(_merge_heaps, k=k)
    statistics = _compute_corpus_stats(corpus, postings, index_bytes)
    search_fn = partial(_search_block, statistics=statistics, scoring=scoring)
    results = [
        search_fn(corpus, block, emit_fn, merge_fn) for block in whole_item_blocks
    ]
    if split_item_blocks:
        results.append(
            merge_fn(_sum_partial_scores(corpus, split_item_blocks, search_fn, k))
        )
    ranked = reduce(DataFrame.union, results).select("item", "rank", "doc", "score")
    return ranked.toDF(item_column, "rank", id_column, "score")


def _build_index_blocks(
    postings: DataFrame, index_bytes: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the blocks for whole items and for split oversized items, each within `index_bytes`."""
    by_item = postings.withColumn("lot", xxhash64("item"))
    bucket_sizes = _compute_bucket_sizes(by_item)
    if not bucket_sizes.count or bucket_sizes.measured["largest"] <= index_bytes:
        return _partition_postings(by_item, bucket_sizes, index_bytes), []
    with_sizes = materialize(
        salted_join(
            by_item, bucket_sizes.rows, ["lot"], weight="postings", spread_by="term"
        )
    )
    within_limit = col("size") <= index_bytes
    subsets = with_sizes.filter(within_limit), with_sizes.filter(
        ~within_limit
    ).withColumn("lot", xxhash64("item", "term"))
    whole_item_blocks, split_item_blocks = (
        _partition_postings(df, _compute_bucket_sizes(df), index_bytes)
        for df in subsets
    )
    return whole_item_blocks, split_item_blocks


def _compute_bucket_sizes(postings: DataFrame) -> ScratchTable:
    size_bytes = F.sum(octet_length("term") + _POSTING_BYTES)
    bucket_sizes = postings.groupBy("lot").agg(
        size_bytes.alias("size"), count("*").alias("postings")
    )
    return write_scratch(bucket_sizes, total=F.sum("size"), largest=F.max("size"))


def _partition_postings(
    postings: DataFrame, bucket_sizes: ScratchTable, index_bytes: int
) -> list[DataFrame]:
    """Partition postings by hash bucket (`lot`) into blocks of at most `index_bytes`."""
    if not bucket_sizes.count or bucket_sizes.measured["total"] <= index_bytes:
        return [postings]
    if bucket_sizes.measured["largest"] > index_bytes:
        raise ValueError(
            f"one term needs an index of {bucket_sizes.measured['largest']} bytes"
        )
    num_blocks = math.ceil(1.1 * bucket_sizes.measured["total"] / index_bytes)
    while True:
        block_sizes = dict(
            bucket_sizes.rows.groupBy(pmod("lot", lit(num_blocks)))
            .sum("size")
            .collect()
        )
        if max(block_sizes.values()) <= index_bytes:
            return [
                postings.filter(pmod("lot", lit(num_blocks)) == block_id)
                for block_id in block_sizes
            ]
        num_blocks = math.ceil(1.25 * num_blocks)


def _count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's length in terms, then row, term id and frequency arrays for `terms`."""
    data, offsets = flatten_bytes(texts)
    normalized = split_bytes(_FOLDED.take(data), offsets).view(pa.large_string())
    tokenized = pc.ascii_split_whitespace(normalized)
    tokens = tokenized.flatten()
    rows = pc.list_parent_indices(tokenized).to_numpy()
    doc_lengths = np.bincount(
        rows[pc.binary_length(tokens).to_numpy() > 0], minlength=len(texts)
    )
    term_ids = pc.index_in(tokens, terms).fill_null(-1).to_numpy()
    packed_keys, term_freqs = np.unique(
        (rows << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    return doc_lengths, packed_keys >> 32, packed_keys & 0xFFFFFFFF, term_freqs


@dataclass(frozen=True)
class _CorpusStats:
    """Non-empty document count, total term count and query term document frequencies (`holders`)."""

    documents: int
    terms: int
    holders: DataFrame

    def holders_of(self, terms: pa.Array, postings: DataFrame) -> np.ndarray:
        """Return the document frequency of each of the distinct `terms` in a block of postings."""
        doc_freqs = self.holders.join(
            postings.select("term").distinct(), "term"
        ).toArrow()
        indices = pc.index_in(
            terms, doc_freqs["term"].combine_chunks().cast(terms.type)
        )
        return doc_freqs["holders"].take(indices).fill_null(0).to_numpy()


def _compute_corpus_stats(
    corpus: DataFrame, postings: DataFrame, index_bytes: int
) -> _CorpusStats:
    """Compute statistics for all blocks at once, which saves scans as items share most terms."""
    vocabulary = postings.select("term").distinct().withColumn("lot", xxhash64("term"))
    vocabulary_blocks = _partition_postings(
        vocabulary, _compute_bucket_sizes(vocabulary), index_bytes
    )
    freq_tables = [
        _count_doc_frequencies(corpus, block.select("term").toArrow()["term"])
        for block in vocabulary_blocks
    ]
    num_docs, total_terms = (
        freq_tables[0].measured[name] or 0 for name in ("documents", "terms")
    )
    return _CorpusStats(
        num_docs,
        total_terms,
        read_scratch_tables(freq_tables).select("term", "holders"),
    )


def _count_doc_frequencies(corpus: DataFrame, terms: pa.ChunkedArray) -> ScratchTable:
    """Compute the document frequency (`holders`) of each term.

    An extra row with a null term holds the corpus totals: the non-empty document count in
    `holders` and the total term count in `size`.
    """
    sc = corpus.sparkSession.sparkContext
    terms_broadcast = sc.broadcast(terms.combine_chunks().cast(pa.large_string()))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms_broadcast.value), np.int64)
        num_docs = 0
        total_terms = 0
        for batch in slice_batches(batches, "text", DEFAULT_SLICE_SIZE):
            doc_lengths, _, term_ids, _ = _count_terms(
                batch["text"], terms_broadcast.value
            )
            doc_freqs += np.bincount(term_ids, minlength=len(doc_freqs))
            num_docs = num_docs + np.count_nonzero(doc_lengths)
            total_terms = total_terms + int(doc_lengths.sum())
        matched_ids = np.flatnonzero(doc_freqs)
        column_names = ["term", "holders", "size"]
        matched_terms = terms_broadcast.value.take(matched_ids).cast(pa.string())
        yield pa.record_batch(
            [matched_terms, doc_freqs[matched_ids], np.zeros_like(matched_ids)],
            column_names,
        )
        yield pa.record_batch(
            [pa.nulls(1, pa.string()), [num_docs], [total_terms]], column_names
        )

    partial_counts = map_batches(
        corpus.select("text"), count_partition, "term string, holders long, size long"
    )
    totals = (
        partial_counts.groupBy("term")
        .sum("holders", "size")
        .toDF(*partial_counts.columns)
    )
    freq_table = write_scratch(totals, documents=F.max("holders"), terms=F.sum("size"))
    terms_broadcast.destroy()
    return freq_table


@dataclass(frozen=True)
class _ItemIndex:
    """Inverted index from terms to items, in CSR layout.

    The postings for term `t` are the slice `starts[t]:starts[t + 1]` of `holders` (item indices)
    and `repeats` (query term frequencies).
    """

    items: pa.Array
    terms: pa.Array
    starts: np.ndarray
    holders: np.ndarray
    repeats: np.ndarray

    @classmethod
    def of(cls, postings: pa.Table) -> "_ItemIndex":
        items = (
            postings["item"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        terms = (
            postings["term"]
            .combine_chunks()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        term_ids = terms.indices.to_numpy()
        order = np.argsort(term_ids, kind="stable")
        item_indices = items.indices.to_numpy()[order]
        term_freqs = postings["repeats"].to_numpy()[order]
        offsets = lengths_to_offsets(np.bincount(term_ids))
        return cls(
            items.dictionary, terms.dictionary, offsets, item_indices, term_freqs
        )

    def scores(
        self, rows: np.ndarray, terms: np.ndarray, term_scores: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row indices and a document-by-item score matrix for each chunk of documents."""
        doc_rows, doc_indices = np.unique(rows, return_inverse=True)
        fanouts = self.starts[terms + 1] - self.starts[terms]
        num_items = len(self.items)
        chunk_ids = (
            np.cumsum(np.bincount(doc_indices, fanouts) + num_items) // _CELLS_AT_ONCE
        )
        chunk_bounds = np.searchsorted(
            doc_indices, np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=np.inf))
        )
        for chunk in map(slice, chunk_bounds, chunk_bounds[1:]):
            first, last = doc_indices[chunk][[0, -1]]
            posting_indices = ranges(self.starts[terms[chunk]], fanouts[chunk])
            flat_indices = (
                np.repeat((doc_indices[chunk] - first) * num_items, fanouts[chunk])
                + self.holders[posting_indices]
            )
            totals = np.zeros((last - first + 1) * num_items, np.int64)
            np.add.at(
                totals,
                flat_indices,
                np.repeat(term_scores[chunk], fanouts[chunk])
                * self.repeats[posting_indices],
            )
            yield doc_rows[first : last + 1], totals.reshape(-1, num_items)


class _TopKHeaps:
    """One min-heap per item, holding the top `k` documents seen so far."""

    def __init__(self, items: int, k: int):
        self.k, self.heaps = k, [[] for _ in range(items)]
        # Admission threshold for each heap: the score to beat and the document id that breaks ties.
        self.bar_scores = np.zeros(items, np.int64)
        self.bar_ids = np.full(items, _NO_ID)

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Update the heaps from a document-by-item score matrix, with at most `k` pushes each."""
        wins_tie = (scores == self.bar_scores) & (ids[:, None] < self.bar_ids)
        rows, items = np.nonzero((scores > self.bar_scores) | wins_tie)
        order = np.lexsort((ids[rows], -scores[rows, items], items))
        top_k = order[ranges(0, np.bincount(items)) < self.k]
        rows, items = rows[top_k], items[top_k]
        candidates = np.column_stack([items, scores[rows, items], ids[rows]])
        for item, score, doc_id in candidates.tolist():
            heap = self.heaps[item]
            (heapq.heappush if len(heap) < self.k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self.k:
                self.bar_scores[item], self.bar_ids[item] = heap[0][0], -heap[0][1]

    def rows(self, items: pa.Array) -> pa.RecordBatch:
        entries = [
            (i, -neg_doc_id, score)
            for i, heap in enumerate(self.heaps)
            for score, neg_doc_id in heap
        ]
        item_indices, ids, scores = np.array(entries, np.int64).reshape(-1, 3).T.copy()
        doc_ids = pa.array(ids, mask=ids == _NO_ID)
        return pa.record_batch(
            {"item": items.take(item_indices), "doc": doc_ids, "score": scores}
        )


def _emit_top_k(
    items: pa.Array, scored: _ScoredBatches, k: int
) -> Iterator[pa.RecordBatch]:
    heaps = _TopKHeaps(len(items), k)
    for docs, scores in scored:
        heaps.offer(docs["doc"].fill_null(_NO_ID).to_numpy(), scores)
    yield heaps.rows(items)


def _emit_all_scores(
    items: pa.Array, scored: _ScoredBatches
) -> Iterator[pa.RecordBatch]:
    for docs, scores in scored:
        rows, item_indices = np.nonzero(scores)
        columns = [
            items.take(item_indices),
            *docs.take(rows).columns,
            scores[rows, item_indices],
        ]
        yield pa.record_batch(columns, ["item", *docs.schema.names, "score"])


def _sum_partial_scores(
    corpus: DataFrame,
    blocks: list[DataFrame],
    search_fn: Callable[..., DataFrame],
    k: int,
) -> DataFrame:
    """Sum the scores of items split across blocks, as partial scores cannot be pruned to top k."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(df.columns).count()

    hashed_corpus = corpus.withColumn("text_hash", xxhash64("text"))
    partial_scores = [
        search_fn(hashed_corpus, block, _emit_all_scores, count_duplicates)
        for block in blocks
    ]
    copies = sequence(lit(1), least(F.max("count"), lit(k)))
    total_scores = (
        reduce(DataFrame.union, partial_scores)
        .groupBy("item", "doc", "text_hash")
        .agg(F.sum("score").alias("score"), copies.alias("copies"))
    )
    return total_scores.withColumn("copies", explode("copies")).select(
        "item", "doc", "score"
    )


def _search_block(
    corpus: DataFrame,
    postings: DataFrame,
    keep: Callable[[pa.Array, _ScoredBatches], Iterator[pa.RecordBatch]],
    merge: Callable[[DataFrame], DataFrame],
    statistics: _CorpusStats,
    scoring: Bm25,
) -> DataFrame:
    """Score the corpus against one block of postings.

    `keep` selects the scores each task emits, and `merge` combines them. The result is
    materialized so that the broadcast index can be destroyed.
    """
    sc = corpus.sparkSession.sparkContext
    index_rows = postings.select("item", "term", "repeats")
    index_broadcast = sc.broadcast(vars(_ItemIndex.of(index_rows.toArrow())))
    num_docs = statistics.documents
    total_terms = statistics.terms
    doc_freqs = statistics.holders_of(index_broadcast.value["terms"], postings)
    idf_broadcast = sc.broadcast(scoring.weights(doc_freqs, num_docs))

    def score_batches(
        index: _ItemIndex, batches: Iterator[pa.RecordBatch]
    ) -> _ScoredBatches:
        for batch in slice_batches(batches, "text", DEFAULT_SLICE_SIZE):
            doc_lengths, rows, term_ids, term_freqs = _count_terms(
                batch["text"], index.terms
            )
            if len(rows):
                length_norms = scoring.lengths(doc_lengths, num_docs, total_terms)
                term_scores = idf_broadcast.value[term_ids] * scoring.gains(
                    term_freqs, length_norms[rows]
                )
                for doc_rows, scores in index.scores(rows, term_ids, term_scores):
                    yield batch.drop_columns("text").take(doc_rows), scores

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ItemIndex(**index_broadcast.value)
        return keep(index.items, score_batches(index, batches))

    item_type = postings.schema["item"].dataType.simpleString()
    key_schema = ", ".join(f"{name} long" for name in corpus.columns if name != "text")
    candidates = map_batches(
        corpus, search_partition, f"item {item_type}, {key_schema}, score long"
    )
    merged = materialize(merge(candidates))
    index_broadcast.destroy()
    idf_broadcast.destroy()
    return merged


def _merge_heaps(heaps: DataFrame, k: int) -> DataFrame:
    """Merge per-task heaps in two stages, so that no single task receives all heaps for an item."""
    order = [desc("score"), "doc"]
    grouped = heaps.withColumn("merge", floor(spark_partition_id() / _HEAPS_PER_MERGE))
    merged = top_per_group(grouped, ["item", "merge"], order, k)
    return top_per_group(merged.select(heaps.columns), ["item"], order, k)
