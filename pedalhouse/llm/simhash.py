"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lower, lpad, struct
from xxhash import xxh64_intdigest

from pedalhouse.llm.corpus import DOC_KEY, doc_key, to_keyed_rows, stored, utf8
from pedalhouse.llm.hamming_join import EDGE_COLUMNS, find_spanning_edges
from pedalhouse.llm.tasks import Rows, map_to_rows
from pedalhouse.operators.components import connected_components

SHINGLE_SEED = 42

# Count bits in batches of this size so that the 16-bit counters cannot overflow.
SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHashRule:
    """Shingle size in words and the maximum Hamming distance between matching fingerprints.

    ``root_blocks`` and ``page_size`` tune the index; see ``find_spanning_edges``.
    """

    shingle_words: int = 4
    max_distance: int = 4
    root_blocks: int = 1
    page_size: int = 2048


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[words[start:] for start in range(width)], strict=False)
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of each input row.

    ``component_id`` is the smallest id in the connected component of matching fingerprints. Texts
    are not truncated. Null texts and texts with no words have fingerprint 0 and are matched as
    usual. Rows with null ids are matched too, but ``component_id`` is null only if every id in the
    component is null. Duplicate rows are preserved, and empty input returns an empty result.
    """
    fingerprints, groups = _assign_components(docs, rule)
    hex_fingerprint = lower(lpad(F.hex("code"), 16, "0"))
    return fingerprints.join(groups, "code").select(
        "doc_id",
        hex_fingerprint.alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep the row with the smallest id in each ``near_duplicate_groups`` component, unchanged.

    Null ids sort last, a text checksum breaks ties, and exact duplicates are reduced to one row.
    """
    _, groups = _assign_components(docs, rule)
    representatives = groups.filter(col("first") == col("leader")).select("leader.*")
    unique_docs = to_keyed_rows(docs).dropDuplicates(DOC_KEY)
    return unique_docs.join(representatives, DOC_KEY, "left_semi").select("row.*")


def _assign_components(
    docs: DataFrame, rule: SimHashRule
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint (``code``) and each fingerprint's component assignment.

    An assignment holds the fingerprint's ``first`` document and its component's representative
    (``leader``).
    """
    texts = docs.select(*doc_key(), col("doc_id").cast("long"), utf8())
    task = partial(_fingerprint_texts, rule.shingle_words)
    fingerprints = stored(
        map_to_rows(texts, task, "doc_key long, doc_tag long, doc_id long, code long"),
        "fingerprints",
    )
    first_doc = F.min(struct(*DOC_KEY, "doc_id"))
    codes = stored(fingerprints.groupBy("code").agg(first_doc.alias("first")), "codes")

    edges = find_spanning_edges(
        codes, rule.max_distance, rule.root_blocks, rule.page_size
    )
    members = connected_components(edges, EDGE_COLUMNS).select("node", "component")
    members = members.withColumnRenamed("node", "code")
    representatives = (
        members.join(codes, "code")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    groups = codes.join(
        members.join(stored(representatives, "leaders"), "component"), "code", "left"
    )
    groups = groups.select("code", "first", coalesce("leader", "first").alias("leader"))
    return fingerprints, stored(groups, "groups")


def _fingerprint_texts(shingle_words: int, texts: Rows) -> Rows:
    for *id_fields, text in texts:
        yield *id_fields, fingerprint(text, shingle_words)
