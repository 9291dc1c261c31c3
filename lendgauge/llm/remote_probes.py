"""Probe a filter that is too large to broadcast by shuffling requests to its shards and joining the responses back.

Input rows are serialized into compressed batches, identified by the `parcel` column. Each batch deduplicates its
n-grams, sends one request row per shard range (`lane`), and receives one response row per request. A relay stage
rebatches the requests it receives and probes the next hop in the same way.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendgauge.llm.arrays import as_blobs, distinct, from_blobs, find_run_starts
from lendgauge.llm.lanes import SHARD_RANGE_SCHEMA, ShardRanges, rebatch_by_bytes
from lendgauge.llm.ngrams import NgramLookupResult, Counts
from lendgauge.llm.tasks import release_memory
from lendgauge.sources.scratch import materialize

SERIALIZED_BATCH_SCHEMA = "content binary"
_RESPONSE_SCHEMA = "parcel bigint, lane bigint, token_counts binary, token_levels binary, phrase_levels binary"

ProbeKeys = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RemoteFilter:
    """A distributed filter with materialized `shards`, routing `hops` and a relay batch size of `parcel_bytes`."""

    shards: DataFrame
    hops: Sequence[ShardRanges]
    parcel_bytes: int

    def answer(
        self,
        batches_df: DataFrame,
        questions_of: Callable[[pa.RecordBatch], ProbeKeys],
        build_output: Callable[[pa.RecordBatch, NgramLookupResult], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Probe the filter for each serialized batch and apply `build_output` to its rows and lookup results.

        `questions_of` must return a batch's probe keys: its distinct tokens and phrases, each in ascending order.
        """
        # Materialize so that each batch keeps the same id and rows across task retries.
        batches_df = materialize(
            batches_df.withColumn("parcel", F.monotonically_increasing_id()), "parcels"
        )
        requests_df = batches_df.mapInArrow(
            partial(_build_probe_requests, self.hops[0], questions_of),
            f"{SHARD_RANGE_SCHEMA}, parcel bigint",
        )
        responses_df = (
            self._relayed(requests_df)
            if len(self.hops) > 1
            else self._looked_up(requests_df)
        )

        def merge_responses(
            serialized_batch: pa.Table, responses: pa.Table
        ) -> pa.Table:
            blobs = responses.sort_by("lane").select(NgramLookupResult._fields).columns
            results = NgramLookupResult(
                *map(from_blobs, blobs, (np.int64, np.uint8, np.uint8))
            )
            return pa.Table.from_batches(
                [
                    build_output(
                        _deserialize_batch(serialized_batch["content"][0]), results
                    )
                ]
            )

        return (
            batches_df.groupBy("parcel")
            .cogroup(responses_df.groupBy("parcel"))
            .applyInArrow(merge_responses, schema)
        )

    def _looked_up(self, requests_df: DataFrame) -> DataFrame:
        shards_df = self.shards.select(
            F.col("shard").alias("lane"), "filter", "vocabulary"
        )
        return (
            requests_df.unionByName(shards_df, allowMissingColumns=True)
            .repartition("lane")
            .sortWithinPartitions("lane", F.asc_nulls_first("parcel"))
            .mapInArrow(partial(_probe_shards, self.hops[0]), _RESPONSE_SCHEMA)
        )

    def _relayed(self, requests_df: DataFrame) -> DataFrame:
        lanes = self.hops[0]
        batch_bytes = self.parcel_bytes

        def serialize_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return wrap(batch_bytes, ("tokens", "phrases"), batches)

        def extract_probe_keys(requests: pa.RecordBatch) -> ProbeKeys:
            return tuple(map(distinct, lanes.unpack(requests)))

        def build_responses(
            requests: pa.RecordBatch, results: NgramLookupResult
        ) -> pa.RecordBatch:
            token_idx, phrase_idx = (
                np.unique(keys, return_inverse=True)[1]
                for keys in lanes.unpack(requests)
            )
            return _build_response_batch(
                lanes,
                requests,
                NgramLookupResult(
                    *map(np.take, results, (token_idx, token_idx, phrase_idx))
                ),
            )

        batches_df = lanes.at_relays(requests_df).applyInArrow(
            serialize_requests, SERIALIZED_BATCH_SCHEMA
        )
        return replace(self, hops=self.hops[1:]).answer(
            batches_df, extract_probe_keys, build_responses, _RESPONSE_SCHEMA
        )


def wrap(
    n_bytes: int, columns: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about `n_bytes` in `columns` and serialize each batch as a compressed Arrow IPC stream.

    This is more compact than relying on shuffle compression.
    """
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in rebatch_by_bytes(batches, n_bytes, *columns):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write(batch)
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})
    release_memory()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _build_probe_requests(
    lanes: ShardRanges,
    questions_of: Callable[[pa.RecordBatch], ProbeKeys],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_id, payload in zip(batch["parcel"], batch["content"], strict=True):
            requests = lanes.pack(*questions_of(_deserialize_batch(payload)))
            yield requests.append_column("parcel", pa.repeat(batch_id, len(requests)))
    release_memory()


def _probe_shards(
    lanes: ShardRanges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one response row per request row. Input must be sorted so that each shard precedes its requests."""
    counts = Counts.of([], lanes.n_shards)
    for batch in batches:
        for start, end in pairwise(
            [*find_run_starts(batch["lane"].to_numpy()), len(batch)]
        ):
            if batch["filter"][start].is_valid:
                shard = batch[start : start + 1].rename_columns({"lane": "shard"})
                counts = Counts.of(shard.to_pylist(), lanes.n_shards)
                start = start + 1
            requests = batch[start:end]
            yield _build_response_batch(
                lanes, requests, counts.look_up(*lanes.unpack(requests))
            )
    release_memory()


def _build_response_batch(
    lanes: ShardRanges, requests: pa.RecordBatch, results: NgramLookupResult
) -> pa.RecordBatch:
    """Split the lookup results into one response row per packed request row."""
    n_tokens, n_phrases = lanes.lengths(requests)
    blobs = map(as_blobs, results, (n_tokens, n_tokens, n_phrases))
    return pa.record_batch(
        [requests["parcel"], requests["lane"], *blobs],
        ["parcel", "lane", *NgramLookupResult._fields],
    )
