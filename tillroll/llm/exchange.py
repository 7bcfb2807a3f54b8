"""Shuffle utilities for grouping by keys that occur once per word of the corpus, such as shingles and n-grams.

One Spark row per occurrence would be many times larger than the text, and a hot key would overload a single task.
Instead, documents are hash-partitioned into *buckets* of a few megabytes. Each bucket deduplicates its keys and
packs those in the same *shard* of the key space into one row. A key is therefore sent to its shard at most once per
bucket, regardless of its document frequency, and both sides of every shuffle are hash-partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from types import SimpleNamespace
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tillroll.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix64,
    find_runs,
    stable_argsort,
)
from tillroll.session import get_unset_defaults, settings

BUCKET_BYTES = 4 << 20
# Per-row overhead in a task, added to the text size so that a corpus of very short texts is still split.
_ROW_BYTES = 64


def count_text_bytes(docs: DataFrame) -> int:
    """Return the corpus size in bytes, including per-row overhead. Used to choose the bucket and shard counts."""
    return docs.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 0


def compute_num_parts(total_size: int, part_size: int) -> int:
    return max(1, -(-total_size // part_size))


def compute_num_buckets(corpus_bytes: int, bucket_bytes: int) -> int:
    """Return the number of buckets for a corpus, which is also the number of shards.

    A shard may receive one row from every bucket. Beyond several terabytes those rows would exceed the bucket size,
    so from that point the bucket size grows with the square root of the corpus size, reaching 14 MB at 100 TB.
    """
    return compute_num_parts(
        corpus_bytes, max(bucket_bytes, math.isqrt(2 * corpus_bytes))
    )


def assign_buckets(docs: DataFrame, num_buckets: int) -> DataFrame:
    """Add a `bucket` column. Hashing both id and text spreads duplicate texts and null ids across all buckets."""
    return docs.withColumn(
        "bucket", pmod(xxhash64("doc_id", "text"), lit(num_buckets)).cast("int")
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Map each 64-bit key to a shard that is uncorrelated with any slice of its bits, so a slice can serve as a tag."""
    return ((mix64(keys) >> 32) * np.uint64(num_shards) >> 32).astype(np.int32)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable eager shuffle file cleanup, so each action in the block deletes its shuffle files on completion."""
    with settings(
        spark,
        get_unset_defaults(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
        ),
    ):
        yield


class RecordCodec:
    """Serializes fixed-schema records as one row per (sender, receiver) pair, with one binary column per field."""

    def __init__(self, **types: type) -> None:
        self.types = types
        self.schema = ", ".join(
            [
                "receiver int",
                "sender int",
                "records int",
                *(f"{name} binary" for name in types),
            ]
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **fields: np.ndarray | pa.Array
    ) -> pa.Table:
        """Pack records into one row per receiver, concatenating the bytes of each field's numeric or binary values."""
        order = stable_argsort(receivers)
        starts, lengths = find_runs(receivers[order])
        bounds = np.append(starts, len(order))
        columns = {
            "receiver": receivers[order[starts]].astype(np.int32),
            "sender": np.full(len(starts), sender, np.int32),
            "records": lengths.astype(np.int32),
        }
        for name, dtype in self.types.items():
            if isinstance(fields[name], pa.Array):
                data, offsets = flatten_bytes(fields[name].take(order))
                packed = to_binary_array(data, offsets[bounds])
            else:
                packed = to_binary_array(
                    fields[name].astype(dtype, copy=False)[order], bounds
                )
            columns[name] = packed.cast(pa.binary())
        return pa.table(columns)

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        """Return the fields and `sender` of all records, sorted by sender and then by packing order."""
        rows = rows.sort_by("sender")
        fields = {
            name: flatten_bytes(rows[name])[0].view(dtype)
            for name, dtype in self.types.items()
        }
        return SimpleNamespace(
            sender=np.repeat(rows["sender"].to_numpy(), rows["records"].to_numpy()),
            **fields,
        )


class DistributedLookup(Protocol):
    """A three-step request/response protocol that lets each bucket look up corpus-wide values for its keys."""

    questions: ClassVar[RecordCodec]
    answers: ClassVar[RecordCodec]

    def ask(self, docs: pa.Table) -> tuple[np.ndarray, dict[str, np.ndarray], object]:
        """Return the target shards and fields of a bucket's requests, plus any state that `finish` can reuse."""

    def answer(self, shard: int, requests: SimpleNamespace) -> dict[str, np.ndarray]:
        """Return the response fields, with one response per request received by the shard."""

    def finish(
        self, bucket: int, docs: pa.Table, state: object, responses: SimpleNamespace
    ) -> pa.Table:
        """Build a bucket's output rows from its responses, which are given in request order."""


def sort_deterministically(docs: pa.Table) -> pa.Table:
    """Sort a bucket's documents so that their order is the same across steps and task retries."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def look_up(
    bucketed_docs: DataFrame, lookup: DistributedLookup, schema: StructType | str
) -> DataFrame:
    """Run a distributed lookup over bucketed documents. Texts are shuffled once, and that shuffle is read twice.

    Responses do not include keys: each bucket recomputes its requests, which is cheaper than storing them.
    """

    def build_requests(key: tuple, docs: pa.Table) -> pa.Table:
        shards, fields, _ = lookup.ask(sort_deterministically(docs))
        return lookup.questions.pack(key[0].as_py(), shards, **fields)

    def build_responses(key: tuple, request_rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        requests = lookup.questions.unpack(request_rows)
        return lookup.answers.pack(
            shard, requests.sender, **lookup.answer(shard, requests)
        )

    def build_results(key: tuple, docs: pa.Table, response_rows: pa.Table) -> pa.Table:
        docs = sort_deterministically(docs)
        shards, _, state = lookup.ask(docs)
        response_indices = np.empty(len(shards), np.int64)
        response_indices[stable_argsort(shards)] = np.arange(len(shards))
        received = vars(lookup.answers.unpack(response_rows))
        if len(received.pop("sender")) != len(shards):
            raise RuntimeError("the documents changed while they were being read")
        responses = SimpleNamespace(
            **{name: values[response_indices] for name, values in received.items()}
        )
        return lookup.finish(key[0].as_py(), docs, state, responses)

    requests_df = bucketed_docs.groupBy("bucket").applyInArrow(
        build_requests, lookup.questions.schema
    )
    responses_df = requests_df.groupBy("receiver").applyInArrow(
        build_responses, lookup.answers.schema
    )
    return (
        bucketed_docs.groupBy("bucket")
        .cogroup(responses_df.groupBy("receiver"))
        .applyInArrow(build_results, schema)
    )
