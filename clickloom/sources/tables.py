"""Declared schemas of the raw tables and typed readers for them.

Every reader takes the folder holding the tables as an argument. Parquet is the
storage format for repeated reads (column pruning and filter pushdown reach the
scan); CSV readers with the same schemas cover delimited exports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, B, D, I = T.LongType(), T.StringType(), T.ByteType(), T.DoubleType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Column names and types of the twelve raw tables, in file order.
SCHEMAS: dict[str, T.StructType] = {
    "display_events": _schema(("display_id", L), ("uuid", S), ("document_id", L),
                              ("timestamp", L), ("platform", S), ("geo_location", S)),
    "clicks_train": _schema(("display_id", L), ("ad_id", L), ("clicked", B)),
    "clicks_test": _schema(("display_id", L), ("ad_id", L)),
    "promoted_content": _schema(("ad_id", L), ("document_id", L), ("campaign_id", L),
                                ("advertiser_id", L)),
    "page_views": _schema(("uuid", S), ("document_id", L), ("timestamp", L), ("platform", B),
                          ("geo_location", S), ("traffic_source", B)),
    "documents_meta": _schema(("document_id", L), ("source_id", L), ("publisher_id", L),
                              ("publish_time", T.TimestampType())),
    "documents_topics": _schema(("document_id", L), ("topic_id", L), ("confidence_level", D)),
    "documents_categories": _schema(("document_id", L), ("category_id", L),
                                    ("confidence_level", D)),
    "people": _schema(("people_id", S), ("char_1", S), ("group_1", S), ("char_2", S),
                      ("date", T.DateType()),
                      *[(f"char_{i}", S) for i in range(3, 10)],
                      *[(f"char_{i}", T.BooleanType()) for i in range(10, 38)],
                      ("char_38", I)),
    "activities": _schema(("people_id", S), ("activity_id", S), ("date", T.DateType()),
                          ("activity_category", S), *[(f"char_{i}", S) for i in range(1, 11)],
                          ("outcome", B)),
    "search_queries": _schema(("id", L), ("product_uid", L), ("product_title", S),
                              ("search_term", S), ("relevance", D)),
    "product_descriptions": _schema(("product_uid", L), ("product_description", S)),
}

CLICK_TABLES = ("display_events", "clicks_train", "clicks_test", "promoted_content",
                "page_views", "documents_meta", "documents_topics", "documents_categories")
ALL_TABLES = CLICK_TABLES + ("people", "activities", "search_queries", "product_descriptions")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one Parquet table by name; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def load_tables(spark: SparkSession, root: str, names: Iterable[str] = ALL_TABLES,
                register: bool = False) -> dict[str, DataFrame]:
    """Read a set of tables; optionally register each as a temp view of its name."""
    out = {}
    for name in names:
        df = read_table(spark, root, name)
        if register:
            df.createOrReplaceTempView(name)
        out[name] = df
    return out
