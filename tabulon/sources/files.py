"""Text sources (headed CSV and LIBSVM files) and vector columns built from arrays."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions import densify


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a headed CSV file or folder.

    Without a schema the types are inferred, which costs an extra pass and
    silently drops surplus fields of ragged rows; a declared schema reads every
    field by position, so pass one for production data.
    """
    reader = spark.read.option("header", True)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Read LIBSVM text as ``label`` and a sparse ``features`` vector.

    File indices start at 1 and vector indices at 0.  Giving ``num_features``
    avoids a pass over the data to find the vector size.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def to_vectors(df: DataFrame, values: str, indices: str | None = None, size: str | int | None = None,
               out: str = "features") -> DataFrame:
    """Vector column from dense arrays, or from sparse index and value arrays.

    Dense input is ``values`` alone.  Sparse input gives ``indices`` (0-based)
    and a ``size`` column or constant; the vector is built at O(size) per row.
    """
    if indices is None:
        return df.withColumn(out, array_to_vector(F.col(values)))
    size_col = size if isinstance(size, str) else "_size"
    frame = df if isinstance(size, str) else df.withColumn("_size", F.lit(int(size)))
    dense = frame.withColumn(out, array_to_vector(densify(indices, values, size_col)))
    return dense if isinstance(size, str) else dense.drop("_size")
