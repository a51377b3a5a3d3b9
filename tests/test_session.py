"""Partition sizing grows in step with the input and never goes below Spark's default."""

from __future__ import annotations

from tiffin.session import GiB, MIN_SHUFFLE_PARTITIONS, MiB, partition_conf


def shuffle_partitions(input_bytes: int) -> int:
    return int(partition_conf(input_bytes)["spark.sql.shuffle.partitions"])


def test_small_inputs_keep_the_default_partition_count():
    assert shuffle_partitions(0) == MIN_SHUFFLE_PARTITIONS
    assert shuffle_partitions(10 * MiB) == MIN_SHUFFLE_PARTITIONS


def test_a_partition_holds_the_same_share_at_every_size():
    for size in (1024 * GiB, 10 * 1024 * GiB, 1000 * 1024 * GiB):
        assert shuffle_partitions(size) == size // (512 * MiB)


def test_only_partition_counts_depend_on_the_size():
    small, large = partition_conf(GiB), partition_conf(10**14)
    counts = {"spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"}
    assert {key for key in small if small[key] != large[key]} == counts
    assert len({large[key] for key in counts}) == 1
