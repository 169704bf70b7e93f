"""Intermediate tables go when the result that needed them is written."""

import os

from marketflow.llm.staging import settled, staged
from marketflow.session import shared_dir


def test_only_results_stay(spark):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "marketflow")

    def tables():
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    def inner():
        return staged(staged(spark.range(5), "one").where("id > 1"), "two")

    before = tables()
    outside = staged(spark.range(3), "outside")
    found = settled(spark, lambda: settled(spark, inner, "inner").where("id > 2"), "result")
    assert sorted(r.id for r in found.collect()) == [3, 4] and outside.count() == 3
    assert sorted(name.split("-")[0] for name in tables() - before) == ["outside", "result"]
