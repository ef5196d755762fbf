"""Input tables: where they live and the schemas the jobs expect.

Every table is one Parquet data set named after the table inside a data folder
(``<folder>/<name>.parquet``).  The folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ATTRIBUTES_TYPE = T.StructType([
    T.StructField("price_range", T.StringType()),
    T.StructField("wifi", T.StringType()),
    T.StructField("outdoor_seating", T.StringType()),
    T.StructField("alcohol", T.StringType()),
])

BUSINESS_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.IntegerType()),
    T.StructField("is_open", T.IntegerType()),
    T.StructField("categories", T.StringType()),
    T.StructField("attributes", ATTRIBUTES_TYPE),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("useful", T.IntegerType()),
    T.StructField("funny", T.IntegerType()),
    T.StructField("cool", T.IntegerType()),
])

# Column order of the curated restaurant-review table.
CURATED_REVIEW_COLUMNS = ["business_id", "cool", "date", "funny", "review_id", "stars",
                          "text", "useful", "user_id", "bus_city"]

CURATED_REVIEW_SCHEMA = T.StructType(
    [next(f for f in REVIEW_SCHEMA.fields if f.name == c) for c in CURATED_REVIEW_COLUMNS[:-1]]
    + [T.StructField("bus_city", T.StringType())])

# Recommendations as handed between jobs: headerless CSV bound by position.
RECOMMENDATION_CSV_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

# Aspect profiles as handed between jobs: headerless CSV bound by position.
PROFILE_CSV_SCHEMA = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("ave_stars", T.DoubleType()),
    T.StructField("food", T.DoubleType()),
    T.StructField("environment", T.DoubleType()),
    T.StructField("service", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
])

LEXICON_TABLES = ("lex_sense", "lex_synset", "lex_hypernym", "lex_exception", "lex_tag")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def load_lexicon(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five lexicon tables, keyed by table name."""
    return {name: load(spark, data_dir, name) for name in LEXICON_TABLES}
