"""Exact corpus-wide counts for each block's keys, without a row per key or a broadcast.

The 64-bit keys are range-partitioned into shards. Each block sends each shard one packed row of its
distinct keys and their counts; the shard sums them and returns the totals in the same order. Even a
hot key therefore reaches its shard only once per block, and no executor holds all the counts.

With very many shards, each row would contain very few keys. In that case blocks send requests to a
bounded number of wide ranges, where bundles of requests are merged into new blocks that in turn
query narrower ranges. Rows stay large, and the number of levels is logarithmic in the corpus size.
This tree aggregation stores a second copy of the keys on disk, so it runs in two sequential passes,
each over half of the key space.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimbook.llm.arrays import run_start_mask, distinct, segment_offsets
from claimbook.scaling.evaluation import flat_map_rows, get_shuffle_partitions
from claimbook.workspace import Scratch

KeyCounter = Callable[[dict], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_SHARD = 2_000_000
_FAN_OUT = 2048
_RELAYED_PASSES = 2

_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
_MERGED_REQUEST_SCHEMA = (
    f"{_REQUEST_SCHEMA}, askers array<bigint>, places array<binary>"
)
_RESPONSE_SCHEMA = "block bigint, shard bigint, totals binary, n_counted bigint"


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers, grouping their bytes by significance (byte shuffle)."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.stack(byte_planes, axis=1).view("<u8").ravel()


def pack_ascending(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_ascending(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def aggregate_key_counts(
    blocks: DataFrame,
    count_keys: KeyCounter,
    max_keys: int,
    scratch: Scratch,
    fan_out: int = _FAN_OUT,
) -> DataFrame:
    """Materialize the global ``totals`` of the keys in each ``block``, as a list of packed parts.

    ``count_keys`` returns a row's distinct, uniformly distributed keys in ascending order, and
    their counts. ``max_keys`` is an upper bound on the number of keys returned across all rows. The
    ``n_counted`` column sums to the number of distinct keys with a positive total. ``fan_out`` does
    not affect the result.
    """
    spark = blocks.sparkSession
    n_shards = max(get_shuffle_partitions(spark), math.ceil(max_keys / _KEYS_PER_SHARD))

    def exchange_counts(
        source_blocks: DataFrame,
        key_counter: KeyCounter,
        n_ranges: int,
        merge_scratch: Scratch,
    ) -> DataFrame:
        n_ranges = min(n_ranges, n_shards)
        bundles_per_range = math.ceil(n_shards / n_ranges)
        bundle = F.col("shard") * bundles_per_range + F.pmod(
            F.xxhash64("block"), F.lit(bundles_per_range)
        )
        requests = (
            flat_map_rows(
                source_blocks,
                lambda row: _build_requests(row["block"], *key_counter(row), n_ranges),
                _REQUEST_SCHEMA,
            )
            .withColumn("bundle", bundle.cast("int"))
            .repartitionById(n_ranges * bundles_per_range, "bundle")
            .groupBy("bundle")
        )
        if bundles_per_range == 1:
            responses = requests.applyInArrow(_build_responses, _RESPONSE_SCHEMA)
        else:
            merged = merge_scratch.store(
                requests.applyInArrow(_merge_requests, _MERGED_REQUEST_SCHEMA)
            )
            totals = exchange_counts(
                merged.drop("places"),
                _unpack_request,
                n_ranges * fan_out,
                merge_scratch,
            )
            merged_with_totals = merged.drop("keys", "counts").join(totals, "block")
            responses = flat_map_rows(
                merged_with_totals, _fan_out_responses, _RESPONSE_SCHEMA
            )
        parts = F.sort_array(F.collect_list(F.struct("shard", "totals")))["totals"]
        return responses.groupBy("block").agg(
            parts.alias("totals"), F.sum("n_counted").alias("n_counted")
        )

    def materialize_totals(
        key_counter: KeyCounter, output_scratch: Scratch
    ) -> DataFrame:
        with Scratch(spark) as merge_scratch:
            return output_scratch.store(
                exchange_counts(blocks, key_counter, fan_out, merge_scratch)
            )

    if n_shards <= fan_out:
        return materialize_totals(count_keys, scratch)
    with Scratch(spark) as pass_scratch:
        pass_results = (
            materialize_totals(
                _key_counter_for_pass(count_keys, pass_index), pass_scratch
            ).withColumn("at", F.lit(pass_index))
            for pass_index in range(_RELAYED_PASSES)
        )
        ordered_totals = F.sort_array(F.collect_list(F.struct("at", "totals")))[
            "totals"
        ]
        return scratch.store(
            reduce(DataFrame.unionByName, pass_results)
            .groupBy("block")
            .agg(
                F.flatten(ordered_totals).alias("totals"),
                F.sum("n_counted").alias("n_counted"),
            )
        )


def unpack_totals(parts: Iterable[bytes] | None) -> np.ndarray:
    """Unpack a block's ``totals`` into one array, which is empty if the block has no keys."""
    return np.concatenate([np.zeros(0), *map(unpack, parts or [])])


def _range_partition_ids(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    return (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)


def _key_counter_for_pass(count_keys: KeyCounter, pass_index: int) -> KeyCounter:
    def count_keys_in_pass(row: dict) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = count_keys(row)
        in_pass = _range_partition_ids(keys, _RELAYED_PASSES) == pass_index
        return keys[in_pass], counts[in_pass]

    return count_keys_in_pass


def _build_requests(
    block_id: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> Iterator[dict]:
    shard_ids = _range_partition_ids(keys, n_ranges)
    starts = np.flatnonzero(run_start_mask(shard_ids)).tolist()
    for start, end in zip(starts, [*starts[1:], len(keys)]):
        packed = {
            "keys": pack_ascending(keys[start:end]),
            "counts": pack(counts[start:end]),
        }
        yield {"block": block_id, "shard": int(shard_ids[start]), **packed}


def _unpack_request(request: dict) -> tuple[np.ndarray, np.ndarray]:
    return unpack_ascending(request["keys"]), unpack(request["counts"])


def _sum_request_counts(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their totals, and each request's indices into those keys."""
    keys, counts = zip(*map(_unpack_request, requests.to_pylist()))
    all_keys = np.concatenate(keys)
    unique_indices, inverse = distinct(all_keys)
    request_indices = np.split(inverse, segment_offsets(list(map(len, keys)))[1:-1])
    return (
        all_keys[unique_indices],
        np.bincount(inverse, np.concatenate(counts)),
        request_indices,
    )


def _build_responses(requests: pa.Table) -> pa.Table:
    _, totals, request_indices = _sum_request_counts(requests)
    n_counted = np.zeros(len(request_indices), np.int64)
    n_counted[0] = np.count_nonzero(totals)
    response_columns = {
        "totals": [pack(totals[indices]) for indices in request_indices],
        "n_counted": n_counted,
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **response_columns}
    )


def _merge_requests(requests: pa.Table) -> pa.Table:
    keys, totals, request_indices = _sum_request_counts(requests)
    bundle = {
        "block": requests["bundle"][0].as_py(),
        "shard": requests["shard"][0].as_py(),
        "keys": pack_ascending(keys),
        "counts": pack(totals),
        "askers": requests["block"].to_pylist(),
        "places": [
            pack_ascending(indices.astype(np.uint64)) for indices in request_indices
        ],
    }
    return pa.Table.from_pylist([bundle])


def _fan_out_responses(bundle: dict) -> Iterator[dict]:
    totals = unpack_totals(bundle["totals"])
    count_field = {"n_counted": bundle["n_counted"]}
    for block_id, packed_indices in zip(bundle["askers"], bundle["places"]):
        block_totals = pack(totals[unpack_ascending(packed_indices)])
        yield {
            **count_field,
            "block": block_id,
            "shard": bundle["shard"],
            "totals": block_totals,
        }
        count_field = {"n_counted": 0}
