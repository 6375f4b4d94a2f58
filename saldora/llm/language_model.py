"""Stupid-backoff n-gram scoring (Brants et al., 2007) using hash-partitioned count tables.

A word's score is ``count(n-gram) / count(context)`` for the longest n-gram ending in that word that occurs in
the corpus, multiplied by ``backoff`` for each longer n-gram that does not. An out-of-vocabulary word backs off
once more, to ``1 / corpus size``.

The job is relational: explode texts into n-grams, aggregate them into a count table per order, join the table
to the exploded n-grams, and sum per document. One Spark row per n-gram would produce shuffle files several
times the corpus size and dominate the run time, so the data is shuffled as columnar chunks instead:

* A *block* is a batch of whole documents totalling about a million words.
* A *bucket* is a range of n-gram hashes. The bucket count is chosen to keep each about the size of a block.
* A shuffled row holds one block's distinct n-grams for one bucket. This limits skew: even a very frequent
  n-gram is sent to its bucket only once per block.

No table is broadcast, collected or pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldora.llm.text import batch_by_size, sanitize_utf8
from saldora.operators.keyed import union_by_name
from saldora.operators.staging import observe
from saldora.session import override_settings
from saldora.sources.scratch import (
    create_removable_scratch_folder,
    create_scratch_folder,
)

_BYTES_PER_WORD = 6
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows are several megabytes each, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    *,
    order: int = 3,
    backoff: float = 0.4,
    block_words: int = 1_000_000,
) -> DataFrame:
    """Score ``documents`` against the n-gram counts of ``corpus``.

    Returns ``doc_id``, ``n_words``, ``log_score`` and ``perplexity``, with one output row per input row even if
    ids are null or duplicated. A null or empty text has a ``log_score`` of 0 and a null perplexity.

    If ``corpus`` is omitted, the documents are scored against themselves using leave-one-out counts.
    Texts are lower-cased and split on ASCII whitespace, and n-grams do not cross document boundaries.
    ``block_words`` controls the block size and does not affect the scores.
    """
    blocks, total_words = _build_blocks(documents, block_words)
    corpus_blocks, corpus_words = (
        (blocks, total_words) if corpus is None else _build_blocks(corpus, block_words)
    )
    excluded_count = int(corpus is None)
    num_buckets = math.ceil(max(total_words, corpus_words, 1) / block_words)
    joined_counts = []
    for n in range(order, 0, -1):
        counts_dir, remove_counts_dir = create_removable_scratch_folder(
            documents.sparkSession, "counts"
        )
        counts = _materialize(
            _build_count_table(
                _explode_ngrams(corpus_blocks, n, num_buckets), excluded_count
            ),
            counts_dir,
        )
        joined_counts.append(
            _materialize(
                _join_corpus_counts(_explode_ngrams(blocks, n, num_buckets), counts)
            ).withColumn("n", F.lit(n))
        )
        remove_counts_dir()
    scores = _sum_log_scores(
        blocks,
        union_by_name(joined_counts),
        order,
        backoff,
        max(corpus_words - excluded_count, 1),
    )
    return scores.withColumn(
        "perplexity", F.exp(F.try_divide(-F.col("log_score"), "n_words"))
    )


@dataclass(frozen=True)
class _TokenBlock:
    """The hashed ``words`` of consecutive documents, with their ``positions`` within each document."""

    lengths: np.ndarray
    words: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, row: dict) -> _TokenBlock:
        lengths = np.frombuffer(row["lengths"], np.int64)
        words = np.frombuffer(row["vocabulary"], np.uint64)[
            np.frombuffer(row["codes"], np.int32)
        ]
        return cls(
            lengths,
            words,
            np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths),
        )

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word that has at least ``n - 1`` words of context."""
        hashes = self.words
        for _ in range(1, n):
            context_hashes = np.roll(hashes, 1) * _HASH_MULTIPLIER
            hashes = (
                context_hashes ^ (context_hashes >> np.uint64(32))
            ) * _HASH_MULTIPLIER + self.words
        return hashes[self.positions >= n - 1]

    def log_scores(
        self, counts_by_order: Sequence[np.ndarray], backoff: float, corpus_words: int
    ) -> np.ndarray:
        """Return each document's log score from the per-order corpus counts of the block's sorted, distinct n-grams."""
        scores = np.full(len(self.words), 1 / corpus_words)
        context_counts = np.full(len(self.words), corpus_words)
        for n, distinct_counts in enumerate(counts_by_order, 1):
            has_context = self.positions >= n - 1
            ngram_counts = np.zeros(len(self.words), np.int64)
            ngram_counts[has_context] = distinct_counts[
                np.unique(self.ngrams(n), return_inverse=True)[1]
            ]
            scores[has_context] *= backoff
            np.divide(
                ngram_counts,
                context_counts,
                out=scores,
                where=(ngram_counts > 0) & (context_counts > 0),
            )
            context_counts = np.roll(ngram_counts, 1)
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.bincount(doc_indices, np.log(scores), len(self.lengths)).astype(
            np.float64
        )


def _build_blocks(documents: DataFrame, block_words: int) -> tuple[DataFrame, int]:
    """Return the materialized blocks, each with its own vocabulary, and the total word count."""

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        sizes = [
            size + _BYTES_PER_WORD
            for size in pc.binary_length(batch["text"]).to_pylist()
        ]
        for row_indices in batch_by_size(
            range(len(sizes)), sizes.__getitem__, block_words
        ):
            yield batch.slice(row_indices[0], len(row_indices))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            sub_batch for batch in batches for sub_batch in split_batch(batch)
        )
        for block in batch_by_size(
            sub_batches,
            lambda sub_batch: sub_batch.nbytes,
            block_words * _BYTES_PER_WORD,
        ):
            yield pa.record_batch(_encode_block(pa.concat_batches(block)))

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    )
    blocks = texts.mapInArrow(
        encode_batches,
        "doc_ids array<bigint>, lengths binary, vocabulary binary, codes binary",
    )
    blocks_with_id = blocks.withColumn("block", F.monotonically_increasing_id())
    observed, observation = observe(blocks_with_id, code_bytes=F.sum(F.length("codes")))
    return (
        _materialize(observed),
        (observation.get["code_bytes"] or 0) // np.dtype(np.int32).itemsize,
    )


def _encode_block(documents: pa.RecordBatch) -> dict:
    tokens = pc.ascii_split_whitespace(pc.utf8_lower(documents["text"]))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return {
        "doc_ids": pa.ListArray.from_arrays([0, len(documents)], documents["doc_id"]),
        "lengths": [np.bincount(doc_indices, minlength=len(documents)).tobytes()],
        "vocabulary": [
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64).tobytes()
        ],
        "codes": [words.indices.to_numpy().tobytes()],
    }


def _explode_ngrams(blocks: DataFrame, n: int, num_buckets: int) -> DataFrame:
    """Return one row per ``block`` and ``bucket`` with its sorted, distinct ``grams`` and their ``counts``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        ):
            ngrams, counts = np.unique(
                _TokenBlock.of(row).ngrams(n), return_counts=True
            )
            bucket_ids, offsets = np.unique(
                (ngrams >> np.uint64(32)) * num_buckets >> np.uint64(32),
                return_index=True,
            )
            if len(ngrams):
                yield pa.record_batch(
                    {
                        "block": np.full(len(bucket_ids), row["block"]),
                        "bucket": bucket_ids.astype(np.int64),
                        "grams": [
                            chunk.tobytes() for chunk in np.split(ngrams, offsets[1:])
                        ],
                        "counts": [
                            chunk.tobytes()
                            for chunk in np.split(counts.astype(np.int32), offsets[1:])
                        ],
                    }
                )

    return blocks.drop("doc_ids").mapInArrow(
        explode_batches, "block bigint, bucket bigint, grams binary, counts binary"
    )


def _build_count_table(exploded: DataFrame, excluded_count: int) -> DataFrame:
    """Return one row per ``bucket`` with its sorted ``grams`` and their corpus ``counts`` minus ``excluded_count``."""

    def sum_counts(chunks: pa.Table) -> pa.Table:
        ngrams, inverse = np.unique(
            _concat_chunks(chunks["grams"], np.uint64), return_inverse=True
        )
        counts = (
            np.bincount(inverse, _concat_chunks(chunks["counts"], np.int32)).astype(
                np.int64
            )
            - excluded_count
        )
        is_positive = counts > 0
        return pa.table(
            {
                "bucket": chunks["bucket"][:1],
                "grams": [ngrams[is_positive].tobytes()],
                "counts": [counts[is_positive].tobytes()],
            }
        )

    return (
        exploded.drop("block")
        .groupBy("bucket")
        .applyInArrow(sum_counts, "bucket bigint, grams binary, counts binary")
    )


def _join_corpus_counts(exploded: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left merge join each chunk's n-grams to the corpus ``counts`` within each bucket, using 0 for unseen n-grams."""

    def merge_join(chunks: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        # Append the maximum hash as a sentinel so that searchsorted always returns a valid index.
        ngrams = np.append(
            _concat_chunks(corpus_counts["grams"], np.uint64), ~np.uint64(0)
        )
        counts = np.append(_concat_chunks(corpus_counts["counts"], np.int64), 0)

        def lookup_counts(chunk: bytes) -> bytes:
            keys = np.frombuffer(chunk, np.uint64)
            indices = np.searchsorted(ngrams, keys)
            return np.where(ngrams[indices] == keys, counts[indices], 0).tobytes()

        matched_counts = pa.array(
            map(lookup_counts, chunks["grams"].to_pylist()), pa.binary()
        )
        return chunks.select(["block", "bucket"]).append_column(
            "counts", matched_counts
        )

    cogrouped = (
        exploded.drop("counts").groupBy("bucket").cogroup(count_table.groupBy("bucket"))
    )
    return cogrouped.applyInArrow(
        merge_join, "block bigint, bucket bigint, counts binary"
    )


def _sum_log_scores(
    blocks: DataFrame,
    joined_counts: DataFrame,
    order: int,
    backoff: float,
    corpus_words: int,
) -> DataFrame:
    def score_block(block_table: pa.Table, chunks: pa.Table) -> pa.Table:
        (row,) = block_table.to_pylist()
        block = _TokenBlock.of(row)
        sorted_chunks = chunks.sort_by("bucket")
        counts_by_order = (
            sorted_chunks["counts"].filter(pc.equal(sorted_chunks["n"], n))
            for n in range(1, order + 1)
        )
        scores = block.log_scores(
            [_concat_chunks(counts, np.int64) for counts in counts_by_order],
            backoff,
            corpus_words,
        )
        return pa.table(
            {
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "n_words": block.lengths,
                "log_score": scores,
            }
        )

    cogrouped = blocks.groupBy("block").cogroup(joined_counts.groupBy("block"))
    return cogrouped.applyInArrow(
        score_block, "doc_id bigint, n_words bigint, log_score double"
    )


def _concat_chunks(chunks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), dtype)


def _materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to shared scratch storage, clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = path or create_scratch_folder(spark, "ngrams")
    with override_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
