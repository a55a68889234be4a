"""Shared Spark helpers for document keys, word splitting, batch UDFs and training samples."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence
from contextlib import suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegralType, StructType

from shelfpulse.errors import InputError
from shelfpulse.llm.arrays import iter_batch_slices
from shelfpulse.operators.columns import compute_once, free_names
from shelfpulse.operators.joins import lookup_join
from shelfpulse.operators.ranking import top_rows
from shelfpulse.session import configure, release_shuffle_files

MAX_DOC_ID = (1 << 63) - 1


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` on ASCII whitespace, dropping empty strings."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` or its nested lambdas reference it."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def require_integer_doc_id(docs: DataFrame) -> None:
    """Validate that ``doc_id`` has an integral type, for operators that prefer the smallest id."""
    if not isinstance(data_type := docs.schema["doc_id"].dataType, IntegralType):
        raise InputError(
            f"doc_id must be a whole number here, not {data_type.simpleString()}"
        )


def document_sort_key() -> Column:
    """Return ``doc_id`` cast to long, falling back to its hash. Null ids sort last."""
    id_hash = F.when(F.isnotnull("doc_id"), F.xxhash64("doc_id"))
    return F.coalesce(F.col("doc_id").try_cast("long"), id_hash, F.lit(MAX_DOC_ID))


def document_key(*content: Column) -> Column:
    """Build a compact join key that distinguishes content even if ids are duplicated or null."""
    return F.struct(
        document_sort_key().alias("high"), F.xxhash64(*content).alias("low")
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, computing it once per row."""
    (temp_col,) = free_names(["_record"], docs.columns)
    with_struct = compute_once(docs, temp_col, struct_col)
    fields = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def left_join_results(docs: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``, onto ``docs``."""
    (key_col,) = free_names(["_key"], docs.columns)
    result_cols = [column for column in results.columns if column != "key"]
    keyed = docs.withColumn(key_col, key).drop(*result_cols)
    return lookup_join(keyed, results.withColumnRenamed("key", key_col), key_col).drop(
        key_col
    )


def map_text_batches(
    batch_fn: Callable[..., Sequence],
    schema: str,
    text: Column | None = None,
    *extra_cols: Column,
) -> Column:
    """Apply ``batch_fn`` to Arrow slices of about a megabyte and return its columns as a struct.

    ``batch_fn`` receives full texts as UTF-8 bytes (empty for nulls), followed by ``extra_cols``.
    """
    spark_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for row_slice in iter_batch_slices(columns[0]):
            outputs = batch_fn(*(column[row_slice] for column in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(outputs, arrow_type)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    text = text_or_empty() if text is None else F.coalesce(text, F.lit(""))
    return F.arrow_udf(process_batch, spark_type)(text.cast("binary"), *extra_cols)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, which executors may not have."""
    return configure(spark).sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def release_memory(spark: SparkSession) -> None:
    """Release unused Spark driver memory to the operating system.

    Arrow, the JVM heap and the native heap each retain their peak allocation. After plans with
    large literals, this amounts to hundreds of megabytes.
    """
    pa.default_memory_pool().release_unused()
    release_shuffle_files(spark)
    jvm = spark.sparkContext._jvm
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The server's implementation class is private, so call it through the MBeanServer interface.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    # Not all JVMs support this command.
    with suppress(Py4JJavaError):
        invoke.invoke(server, arguments)


def sample_training_data(
    examples: DataFrame, group_key: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct ``label`` and ``text`` rows, up to ``max_rows`` and ``max_bytes`` per group.

    Texts are never truncated and are selected in order of their hash, which is returned as
    ``draw``. The sample is therefore independent of row order and of duplicate texts.
    """
    hashed = examples.select(
        "label", "text", group_key.alias("part"), F.xxhash64("text").alias("draw")
    )
    sizes = hashed.select(
        "part", "draw", "label", F.octet_length("text").alias("bytes")
    )
    sizes = sizes.where(F.col("bytes") <= max_bytes).distinct()
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("part").orderBy("rank"))
    sample_keys = (
        top_rows(sizes, ["draw", "label"], max_rows, ["part"])
        .withColumn("so_far", cumulative_bytes)
        .where(F.col("so_far") <= max_bytes)
        .select("label", "draw")
    )
    sampled = hashed.join(F.broadcast(sample_keys), ["label", "draw"], "left_semi")
    return sampled.select("label", "text", "draw").distinct()
