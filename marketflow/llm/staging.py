"""Intermediate tables of multi-step jobs."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketflow.session import fresh_location, remove_own_path


#: Tables staged on the way to the result of ``settled``; None outside of it.
ON_THE_WAY: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Later steps then neither recompute it nor depend on the executors that
    made it.
    """
    path = fresh_location(frame.sparkSession, purpose)
    if ON_THE_WAY.get() is not None:
        ON_THE_WAY.get().append(path)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def settled(spark: SparkSession, build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """The staged result of ``build``. Tables that it staged on the way are
    deleted once the result is written."""
    outer = ON_THE_WAY.set([])
    try:
        frame = build()
        path = fresh_location(spark, purpose)
        frame.write.parquet(path)
    finally:
        made = ON_THE_WAY.get()
        ON_THE_WAY.reset(outer)
        for old in made:
            remove_own_path(spark, old)
    if ON_THE_WAY.get() is not None:
        ON_THE_WAY.get().append(path)
    return spark.read.schema(frame.schema).parquet(path)


def constant(value: list, kind: str) -> Column:
    """A literal array of any length, as one parsed constant."""
    return F.from_json(F.lit(json.dumps({"v": value})), f"struct<v:{kind}>")["v"]
