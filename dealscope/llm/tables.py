"""Reading the text tables and writing intermediate results to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.session import new_run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back.

    Later steps then neither repeat the work nor depend on executors that held
    its shuffle files.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
