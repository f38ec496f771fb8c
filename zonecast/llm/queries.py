"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and processes its entire input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from zonecast.llm.decontamination import find_contamination
from zonecast.llm.jaccard import assign_near_duplicate_clusters
from zonecast.llm.language_model import score_documents
from zonecast.llm.mixing import MixtureLevel, mix_sources
from zonecast.llm.repeats import remove_repeats
from zonecast.llm.rows import text_or_empty
from zonecast.llm.secrets import KINDS, PATTERNS, find_secrets
from zonecast.llm.toxicity import fit_toxicity, score_toxicity
from zonecast.llm.warc import build_page_index, read_archives, write_archives
from zonecast.session import new_run_folder

# Standard mixture configuration. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ["src10", "src11", "src12", "src13"],
    "news": ["src14", "src15", "src16", "src17"],
    "science": ["src18", "src19"],
}
DOMAIN_WEIGHTS = {"web": 0.4, "books": 0.25, "news": 0.15, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of the document id cast to a string. Null ids get a null fold."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def standard_mixture() -> list[MixtureLevel]:
    """Return the standard mixture levels: weighted domains and languages, then equally weighted sources."""
    domain_cases = (
        when(col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return [
        MixtureLevel(coalesce(*domain_cases, lit("web")), DOMAIN_WEIGHTS),
        MixtureLevel("lang", LANGUAGE_WEIGHTS),
        MixtureLevel("source"),
    ]


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the standard mixture, using its total token count as the budget."""
    samples = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), standard_mixture()
    )
    return samples.selectExpr(
        "doc_id",
        "path[0] AS domain",
        "lang",
        "source",
        "epoch",
        "order_key",
        "n_tokens",
        "leaf_budget",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's spans of 50+ bytes duplicated from an earlier document, and hash the remaining bytes."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 0.85."""
    clusters = assign_near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model and a baseline trained on six of seven folds."""
    held_out = assign_fold(7).eqNullSafe(2)
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), training=~held_out
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on the labels from four of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items leaked in each document and the maximum coverage among them."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "nvl(array_max(leaks.coverage), 0D) AS coverage",
        "leaks.item_id AS item_ids",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and build a page index."""
    archive_dir = new_run_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return build_page_index(read_archives(spark, archive_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the pattern-based matches.

    A pattern's span covers its full match, so an ``assign`` span starts at the keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_sort_key(secret: Column) -> Column:
        label = concat_ws(":", secret.kind, secret.match_start, secret.end).alias(
            "label"
        )
        return struct(
            secret.match_start,
            array_position(lit(KINDS), secret.kind),
            secret.end,
            label,
        )

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sort_key))["label"], ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
