"""Address lists applied as they stood when a page was fetched.

A list changes over time: domains are added, reclassified and cleared. Each
dated entry holds until the next one for its domain, and a capture is judged
by the entry that was active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)"
CLEARED = "cleared"
STILL = "9999-12-31 00:00:00"


def host_of(url: Column) -> Column:
    """Lower-case host name, or null where there is none."""
    host = F.rtrim(F.regexp_extract(F.lower(url), HOST, 1), F.lit("."))
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and all domains above it, most specific first."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals from dated entries (``domain``, ``listed_at``, ``category``).

    An entry holds from its time, included, until the next one of its domain.
    Of several at the same time, the last category in alphabetical order
    counts. Rows without a domain or a time are left out.
    """
    dated = entries.where("domain is not null and listed_at is not null") \
        .groupBy(F.lower("domain").alias("domain"), F.col("listed_at").alias("since")) \
        .agg(F.coalesce(F.max("category"), F.lit(CLEARED)).alias("category"))
    following = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return dated.withColumn("until", F.coalesce(following, F.lit(STILL).cast(dated.schema["since"].dataType)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``host``, ``listed_domain``, ``category`` and ``blocked`` to captures.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``. The most
    specific domain with an active entry decides; the category ``cleared``
    lifts a block from above. To find the active entry, captures and
    intervals meet by domain and year, so that neither a long history nor a
    frequent domain ends up in one place. A capture without a host, a time or
    an active entry is not blocked. Captures with the same id are one.
    """
    last = captures.agg(F.year(F.max("fetched_at"))).first()[0] or 0
    spans = validity(entries).where(F.year("since") <= last).select(
        F.col("domain").alias("listed_domain"), "since", "until", "category",
        F.explode(F.sequence(F.year("since"), F.least(F.year("until"), F.lit(last)))).alias("of_year"))
    asked = captures.select("capture_id", "fetched_at", F.explode(domains_of(host_of(F.col("url")))).alias("domain"))
    active = asked.join(spans, (F.col("domain") == F.col("listed_domain"))
                        & (F.year("fetched_at") == F.col("of_year"))
                        & (F.col("fetched_at") >= F.col("since")) & (F.col("fetched_at") < F.col("until")))
    verdict = active.groupBy(F.col("capture_id").alias("of_capture")).agg(
        F.max(F.struct(F.length("domain").alias("length"), "listed_domain", "category")).alias("found"))
    return captures.join(verdict, F.col("capture_id") == F.col("of_capture"), "left").select(
        *[captures[c] for c in captures.columns], host_of(F.col("url")).alias("host"),
        F.col("found.listed_domain").alias("listed_domain"), F.col("found.category").alias("category"),
        F.coalesce(F.col("found.category") != CLEARED, F.lit(False)).alias("blocked"))
