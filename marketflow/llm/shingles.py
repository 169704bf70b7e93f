"""Documents joined by the word sequences they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.similarity import similar_sets, tuned
from marketflow.tables import read_table


def join_similar(docs: DataFrame, words: int = 4, percent: int = 85, miss: float = 1e-10) -> DataFrame:
    """Group documents whose sets of ``words``-word runs reach a Jaccard similarity.

    A-Z count as lower case; words are split at ASCII white space. A document
    with fewer words has its whole sequence as only element; without words,
    or with null text, it links with nothing. Two documents link when 100 *
    shared >= ``percent`` * united. Returns doc_id, n_shingles and
    component_id, the smallest doc_id reachable by links. ``miss`` bounds the
    chance of not comparing a pair that is just at the threshold. Rows that
    share an id count as one document; a null id stays alone.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    # A merge join whatever the number of members, so that no list of them is
    # ever sent to every executor.
    found = similar_sets(texts, lambda members: texts.join(members.hint("merge"), "id"),
                         tuned(words, percent, miss, rows=4))
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.col("component").alias("component_id"))


def linked_documents(spark, root: str) -> DataFrame:
    """Group of near-equal documents that each document belongs to."""
    return join_similar(read_table(spark, root, "documents"))
