"""Sparse MLlib vectors built with native Spark expressions.

MLlib's encoder and assembler keep one metadata entry per feature in the query plan, which does
not scale to one feature per nickname, and Spark cannot cast a struct to a vector. However, vectors
are stored in Parquet as plain structs, so a table written with that struct can be read back as vectors.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_SPARSE_VECTOR_TYPE = 0


def build_sparse_vector_struct(size: Column, indices: Column, values: Column) -> Column:
    """Build the storage struct of a sparse vector, or null if `indices` is null. Indices must be ascending."""
    vector_type = F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint")
    vector_struct = F.struct(
        vector_type.alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.when(indices.isNotNull(), vector_struct)


def with_vector_type(schema: StructType, column: str) -> StructType:
    """Return the read schema for a table whose `column` was built with `build_sparse_vector_struct`."""
    return StructType(
        [
            StructField(column, VectorUDT()) if field.name == column else field
            for field in schema
        ]
    )
