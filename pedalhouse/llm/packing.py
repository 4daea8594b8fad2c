"""Tokenize documents and pack them into fixed-length training sequences.

Each task packs its own partition into shards of bounded size, so neither text nor tokens are
shuffled. A shard consists of three NumPy files in ``<folder>/shards``:

- ``<shard>.input_ids.npy``: one sequence per row, padded with the end-of-document id.
- ``<shard>.cu_seqlens.npy``: cumulative segment lengths over the flattened matrix, in the format
  that variable-length attention expects. A row's padding is a separate segment.
- ``<shard>.position_resets.npy``: a packed bitmask, one bit per token, set where positions restart.

``<folder>/index`` is a Parquet table with one row per sequence. Spark commits it last, and only
the shards it references are part of the output; failed tasks may leave orphaned shards.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from xxhash import xxh3_64_hexdigest

from pedalhouse.llm.best_fit import best_fit_decreasing
from pedalhouse.llm.corpus import utf8
from pedalhouse.llm.tasks import Rows, chunk_by_size, map_to_rows
from pedalhouse.llm.tokenizer import Tokenizer
from pedalhouse.storage import qualify_path
from pedalhouse.task_files import open_file, whole_file

INDEX_SCHEMA = (
    "shard string, row int, n_tokens int, cu_seqlens array<int>,"
    " doc_ids array<long>, doc_offsets array<long>"
)

# Per-segment memory overhead, in tokens. Bounds the size of a shard made of tiny documents.
SEGMENT_OVERHEAD = 64


class Segment(NamedTuple):
    """A slice of a document's tokens starting at ``offset``, at most one sequence long."""

    doc_id: int | None
    offset: int
    ids: np.ndarray


def pack_documents(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    shard_tokens: int = 2**24,
) -> DataFrame:
    """Write the packed shards and their index to ``folder``, and return the index.

    Only documents longer than a sequence are split, into full sequences plus a remainder, and no
    tokens are dropped. The index records each sequence's ``n_tokens`` before padding, plus its
    segments' ``cu_seqlens``, ``doc_ids`` and ``doc_offsets`` (start positions in their documents).

    Null or empty text is encoded as just the end-of-document id. Every row is packed, so duplicate
    rows are repeated in the training data, and null ids are preserved. Segments of equal length
    keep their input order. Empty input returns an empty index. Fails if the index already exists.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    task = partial(
        _pack_partition, f"{folder}/shards", tokenizer, sequence_length, shard_tokens
    )
    texts = docs.select(col("doc_id").cast("long"), utf8())
    map_to_rows(texts, task, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sequence index of a packed dataset."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index and load ``input_ids`` and ``position_resets`` from the shards."""
    task = partial(_load_sequences, f"{qualify_path(spark, folder)}/shards")
    schema = f"{INDEX_SCHEMA}, input_ids array<int>, position_resets array<int>"
    return map_to_rows(read_index(spark, folder), task, schema)


def position_ids(position_resets: np.ndarray, sequence_length: int) -> np.ndarray:
    """Convert rows of a shard's reset bitmask to each token's position within its segment."""
    resets = np.unpackbits(position_resets, axis=-1, count=sequence_length)
    columns = np.arange(sequence_length)
    return columns - np.maximum.accumulate(resets * columns, axis=-1)


def _pack_partition(
    folder: str, tokenizer: Tokenizer, length: int, shard_tokens: int, texts: Rows
) -> Rows:
    all_segments = _iter_segments(texts, tokenizer, length)
    shards = chunk_by_size(
        all_segments,
        lambda segment: max(len(segment.ids), SEGMENT_OVERHEAD),
        shard_tokens,
    )
    for shard_number, segments in enumerate(shards):
        bins = best_fit_decreasing([len(segment.ids) for segment in segments], length)
        sequences = [[segments[index] for index in indices] for indices in bins]
        arrays = _build_shard_arrays(sequences, tokenizer, length)

        # Put the checksum in the name so a task retry can only overwrite an identical shard.
        checksum = xxh3_64_hexdigest(arrays["input_ids"])
        shard = f"{TaskContext.get().partitionId():06}-{shard_number:03}-{checksum}"
        for name, array in arrays.items():
            with whole_file(folder, f"{shard}.{name}.npy") as stream:
                np.save(stream, array)
        for row, sequence in enumerate(sequences):
            doc_ids, doc_offsets, token_ids = zip(*sequence, strict=True)
            cu_seqlens = list(accumulate(map(len, token_ids), initial=0))
            yield shard, row, cu_seqlens[-1], cu_seqlens, doc_ids, doc_offsets


def _iter_segments(texts: Rows, tokenizer: Tokenizer, length: int) -> Iterator[Segment]:
    for doc_id, text in texts:
        token_ids = tokenizer.encode_document(text.decode(errors="replace"))
        for offset in range(0, len(token_ids), length):
            yield Segment(doc_id, offset, token_ids[offset : offset + length])


def _build_shard_arrays(
    sequences: list[list[Segment]], tokenizer: Tokenizer, length: int
) -> dict[str, np.ndarray]:
    input_ids = np.full((len(sequences), length), tokenizer.end_id, tokenizer.id_type)
    resets = np.zeros(input_ids.shape, bool)
    for row, sequence in enumerate(sequences):
        token_ids = [segment.ids for segment in sequence]
        bounds = list(accumulate(map(len, token_ids), initial=0))
        input_ids[row, : bounds[-1]] = np.concatenate(token_ids)
        resets[row, [bound for bound in bounds if bound < length]] = True
    return {
        "input_ids": input_ids,
        "cu_seqlens": np.append(np.flatnonzero(resets), resets.size),
        "position_resets": np.packbits(resets, axis=1),
    }


def _load_sequences(folder: str, index: Rows) -> Rows:
    def load_array(shard: str, name: str) -> np.ndarray:
        with open_file(f"{folder}/{shard}.{name}.npy") as file:
            return np.load(file)

    for shard, entries in groupby(index, itemgetter(0)):
        input_ids = load_array(shard, "input_ids")
        resets = load_array(shard, "position_resets")
        for entry in entries:
            row = entry[1]
            reset_offsets = np.flatnonzero(np.unpackbits(resets[row]))
            yield *entry, input_ids[row].astype(np.int32), reset_offsets.astype(
                np.int32
            )
