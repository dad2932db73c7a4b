"""Tests for running Spark jobs concurrently."""

from threading import Barrier

from hearthbook.sources.parallel import run_in_parallel


def test_local_properties_are_inherited_and_isolated_per_job(spark):
    sc = spark.sparkContext
    write_barrier = Barrier(2, timeout=60)

    def update_owner(name: str) -> str:
        sc.setLocalProperty("owner", f"{sc.getLocalProperty('owner')}/{name}")
        write_barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    try:
        assert run_in_parallel(spark, ["a", "b"], update_owner) == {
            "a": "caller/a",
            "b": "caller/b",
        }
    finally:
        sc.setLocalProperty("owner", None)
