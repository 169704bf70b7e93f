"""The order pipeline as lazy DataFrames: records -> decoded -> classified ->
valid / invalid -> enriched -> marts.

``OrderPipeline`` wires the steps once for a table folder so that every query
and job reads the same definitions. Nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import Enricher
from ..operators.marts import MARTS, build_mart, distinct_members, finish, listing_partials
from ..operators.quality import data_quality_mart
from ..operators.rules import classify, split_valid
from ..sources.events import decode_events
from ..tables import read_dimensions, read_records

RECORD_CARRY = ["kafka_partition", "kafka_offset"]


class OrderPipeline:
    def __init__(self, spark: SparkSession, root: str, records: DataFrame | None = None,
                 dims: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._records = records
        self._dims = dims

    @cached_property
    def records(self) -> DataFrame:
        return self._records if self._records is not None else read_records(self.spark, self.root)

    @cached_property
    def dims(self) -> dict[str, DataFrame]:
        return self._dims if self._dims is not None else read_dimensions(self.spark, self.root)

    @cached_property
    def decoded(self) -> DataFrame:
        return decode_events(self.records, RECORD_CARRY)

    @cached_property
    def classified(self) -> DataFrame:
        return classify(self.decoded)

    @property
    def valid(self) -> DataFrame:
        return split_valid(self.classified)[0]

    @property
    def invalid(self) -> DataFrame:
        return split_valid(self.classified)[1]

    @cached_property
    def enricher(self) -> Enricher:
        return Enricher(self.dims)

    @cached_property
    def enriched(self) -> DataFrame:
        return self.enricher.enrich(self.valid)

    def mart(self, name: str, approx_lg_k: int | None = None) -> DataFrame:
        if name == "data_quality":
            return data_quality_mart(self.classified)
        mart = MARTS[name]
        # Only the attributes that the mart groups by or counts are looked up.
        attributes = [*mart.keys, *distinct_members(mart).values()]
        enricher = Enricher(self.dims, attributes=attributes)
        if "seller_product_id" in mart.keys and approx_lg_k is None:
            enriched = enricher.enrich(self.valid, listings=False)
            return finish(listing_partials(enriched, enricher.listings, mart), mart)
        return build_mart(enricher.enrich(self.valid), mart, approx_lg_k)
