"""Compute exact token counts, running BPE once per distinct pre-token in the corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from tallymill.llm.arrays import (
    SMALL_BLOCK_BYTES,
    list_array,
    slice_by_size,
    iter_text_blocks,
)
from tallymill.llm.corpus import select_document_texts
from tallymill.llm.counting import collect_most_frequent
from tallymill.llm.marks import sum_by_row
from tallymill.llm.tokenizing import BLOCK_BYTES, Encoder, read_tokenizer_json
from tallymill.operators.joins import union_all
from tallymill.sources.scratch import Workspace

_FREQUENCY_SCHEMA = (
    "doc_id long, n_bytes long, n_tokens long, "
    "rare array<struct<pre_token: string, frequency: long>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Return ``n_bytes`` and ``n_tokens`` for each ``doc_id``, using the given ``tokenizer.json``.

    The BPE piece count of each distinct pre-token is computed once, joined to the per-document
    pre-token frequencies and summed; no token ids are produced. The join is split by frequency.
    The most frequent pre-tokens, up to ``max_broadcast_bytes``, are sent to every task for a
    map-side join. The rest use a shuffle join, where none of them can be a hot key.

    No special tokens are added, a literal special token in a text counts as one token, and long
    texts are not truncated. Null and empty texts have 0 bytes and 0 tokens. Null ids are dropped,
    duplicate ids count once (see ``deduplicate_by_id``), other columns are ignored, and empty
    input produces empty output.
    """
    texts = select_document_texts(docs)
    definition = read_tokenizer_json(tokenizer_path)
    with Workspace(docs.sparkSession, "token-counts") as workspace:
        vocabulary = workspace.store(
            texts.mapInArrow(
                partial(_count_pre_tokens, definition), "pre_token string, count long"
            )
            .groupBy("pre_token")
            .agg(F.sum("count").alias("count"))
            .mapInArrow(
                partial(_with_piece_counts, definition),
                "pre_token string, count long, pieces long",
            )
        )
        frequent = collect_most_frequent(
            vocabulary, "pre_token", max_broadcast_bytes
        ).drop_columns("count")
        partial_counts = workspace.store(
            texts.mapInArrow(
                partial(_compute_frequencies, definition, frequent), _FREQUENCY_SCHEMA
            )
        )
        rare_counts = (
            partial_counts.select("doc_id", inline("rare"))
            .join(vocabulary, "pre_token")
            .select("doc_id", (col("frequency") * col("pieces")).alias("n_tokens"))
        )
        return workspace.result(
            union_all([partial_counts.drop("rare"), rare_counts])
            .groupBy("doc_id")
            .agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
        )


def _count_pre_tokens(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        pre_tokens = encoder.pre_tokens(block["text"])
        yield pa.record_batch(
            {"pre_token": pre_tokens.distinct, "count": np.bincount(pre_tokens.codes)}
        )


def _with_piece_counts(
    definition: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(definition)
    for batch in batches:
        yield batch.append_column("pieces", encoder.piece_counts(batch["pre_token"]))


def _compute_frequencies(
    definition: str, frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield per-document token counts for frequent pre-tokens and frequencies for rare ones."""
    encoder = Encoder(definition)
    for block in iter_text_blocks(batches, BLOCK_BYTES):
        pre_tokens = encoder.pre_tokens(block["text"])
        lookup_indices = pc.index_in(
            pre_tokens.distinct, frequent["pre_token"].combine_chunks()
        )
        piece_counts = (
            frequent["pieces"]
            .combine_chunks()
            .take(lookup_indices)
            .fill_null(0)
            .to_numpy()
        )
        is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)
        sizes = np.diff(pre_tokens.bounds)
        for doc_slice in slice_by_size(sizes, SMALL_BLOCK_BYTES):
            docs = block[doc_slice]
            doc_indices = np.repeat(np.arange(len(docs)), sizes[doc_slice])
            pairs = (
                doc_indices << 32
                | pre_tokens.codes[
                    pre_tokens.bounds[doc_slice.start] : pre_tokens.bounds[
                        doc_slice.stop
                    ]
                ]
            )
            pairs, frequencies = np.unique(pairs, return_counts=True)
            rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
            rare_mask = is_rare[codes]
            rare_entries = pa.StructArray.from_arrays(
                [pre_tokens.distinct.take(codes[rare_mask]), frequencies[rare_mask]],
                ["pre_token", "frequency"],
            )
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"],
                    "n_bytes": pc.binary_length(docs["text"]).cast(pa.int64()),
                    "n_tokens": sum_by_row(
                        rows, frequencies * piece_counts[codes], len(docs)
                    ),
                    "rare": list_array(
                        rare_entries,
                        np.searchsorted(rows[rare_mask], range(len(docs) + 1)),
                    ),
                }
            )
