"""Document keys and helpers for joining results back to their input rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

# Ids can be null or duplicated, so the document key combines the id with a hash of the text.
DOC_KEY = ["doc_rank", "text_hash"]
DOC_KEY_SCHEMA = "doc_rank long, text_hash long"
# Sentinel rank that makes null ids sort last.
NULL_ID_RANK = 2**63 - 1


def id_to_rank(id_column: str) -> Column:
    return coalesce(col(id_column).cast("long"), lit(NULL_ID_RANK))


def rank_to_id(rank: Column) -> Column:
    return nullif(rank, lit(NULL_ID_RANK))


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def select_with_doc_key(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select the document key columns, followed by ``columns``."""
    return docs.select(
        id_to_rank("doc_id").alias("doc_rank"),
        xxhash64(text_or_empty()).alias("text_hash"),
        *columns
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, new_columns: dict[str, Column]) -> DataFrame:
    """Restore the columns packed by ``pack_row`` and append ``new_columns``, replacing any with the same name."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    # In a single projection, a reference in ``new_columns`` could resolve to a restored column as a lateral alias.
    computed_df = df.select(
        "row", *(column.alias(name) for name, column in new_columns.items())
    )
    return computed_df.select(
        *(col("row").getField(name).alias(name) for name in retained_names),
        *new_columns
    )


def join_results_to_docs(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Pack ``docs`` into ``row`` and left join ``results_df``, which must have at most one row per document key."""
    return select_with_doc_key(docs, pack_row()).join(results_df, DOC_KEY, "left")
