"""Conform DataFrames to a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing columns with nulls."""
    quoted_names = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        *(
            f"CAST({quoted_names.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS `{field.name}`"
            for field in schema
        )
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0), schema).filter(lit(False))
