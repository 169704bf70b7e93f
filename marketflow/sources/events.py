"""Order events: decode topic records into typed fields and encode them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeparse import format_event_time, parse_event_time

# The ten fields of an order event, as carried in the JSON value.
EVENT_FIELDS = ["order_id", "customer_id", "seller_product_id", "warehouse_inventory_id",
                "quantity", "selling_price", "amount", "status", "payment_status", "timestamp"]

EVENT_JSON_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("customer_id", T.IntegerType()),
    T.StructField("seller_product_id", T.IntegerType()),
    T.StructField("warehouse_inventory_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("selling_price", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("payment_status", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# A field name that no event has.
END_MARK = "~end of value~"

RECORD_KEYS = ["kafka_partition", "kafka_offset"]


def decode_events(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Decode each record's JSON ``value`` into the ten typed event fields.

    A field whose JSON value does not fit its type is null while the others
    stay; a value that is null, empty, malformed or not an object gives ten
    nulls. The event time is parsed strictly (see ``parse_event_time``).
    ``carry`` lists record columns copied in front (partition and offset by
    default). Works unchanged on streaming DataFrames.
    """
    carry = RECORD_KEYS if carry is None else carry
    # The value is read as the first of two elements, and the second is a mark.
    # Text after the object, a second object or a bracket that closes too early
    # all keep the mark from being the second element. Unpacking the array also
    # keeps later filters from being pushed below the parser and repeating it.
    parsed = F.from_json(F.concat(F.lit("["), F.col("value").cast("string"), F.lit(f',{{"{END_MARK}":1}}]')),
                         T.ArrayType(T.StructType([*EVENT_JSON_SCHEMA, T.StructField(END_MARK, T.IntegerType())])),
                         {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    whole = (F.size("_parsed") == 2) & (F.get("_parsed", F.lit(1))[END_MARK] == 1)
    return (records
            .select(*carry, parsed.alias("_parsed"))
            .select(*carry, F.inline_outer(F.when(whole, F.slice("_parsed", 1, 1))))
            .drop(END_MARK)
            .withColumn("timestamp", parse_event_time(F.col("timestamp"))))


def encode_events(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Serialise decoded events to one JSON object each, nulls kept explicit."""
    carry = RECORD_KEYS if carry is None else carry
    body = F.struct(*[F.col(f) for f in EVENT_FIELDS[:-1]],
                    format_event_time(F.col("timestamp")).alias("timestamp"))
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # The JSON writer quotes non-finite doubles; events carry them as bare
    # NaN / Infinity tokens, which the decoder also accepts.
    text = F.regexp_replace(text, r'"(selling_price|amount)":"(NaN|-?Infinity)"', r'"$1":$2')
    return events.select(*carry, text.alias("value"))
