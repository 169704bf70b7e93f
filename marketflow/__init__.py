"""marketflow: marketplace order analytics on Spark.

Order events arrive as JSON records from a topic. They are decoded, checked
against ordered validation rules, enriched with customer, seller, product and
warehouse data, landed as bronze, silver and dead-letter tables, and
summarised into eight published marts. The same DataFrame functions serve
batch jobs over a whole topic dump and Structured Streaming micro-batches.
The package also loads and checks the stored master tables, fills order tax
totals, and derives reproducible synthetic marketplace data at any scale.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
