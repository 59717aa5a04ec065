"""Queries that run each corpus operator with production settings on a full table in the ``tables`` directory."""

from __future__ import annotations

from datetime import datetime, timezone
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.llm.exact_dedup import group_exact_duplicates
from tradeledger.llm.jaccard_join import group_near_duplicates
from tradeledger.llm.language_id import identify_languages, train_language_profiles
from tradeledger.llm.lm_scoring import score_texts, train_language_model
from tradeledger.llm.mixing import MixConfig, mix_sources
from tradeledger.llm.packing import pack_sequences
from tradeledger.llm.sharding import assign_shards
from tradeledger.llm.texts import word_count
from tradeledger.llm.url_filter import ALLOW, BLOCK, classify_urls
from tradeledger.llm.vector_search import build_index, search_index
from tradeledger.llm.warc import assemble_transactions, read_records
from tradeledger.llm.warc_writer import PAGE_ID_FIELD, write_archives
from tradeledger.scratch import materialize, new_scratch_path

SHARDS = 16
SITE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}
TRAINING_MIX = MixConfig(
    weights=lambda sources: cycle((5, 2, 1)), volume=1.5, max_epochs=2, shards=SHARDS
)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the ``tables`` directory."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _in_fold(fold: int) -> Column:
    """Return a predicate selecting one of five deterministic folds, based on the CRC32 of the document id."""
    return crc32(col("doc_id").cast("string")) % 5 == fold


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on four of the five folds."""
    docs = read_table(spark, tables, "documents")
    held_out = _in_fold(1)
    model = train_language_model(docs.where(~held_out))
    fold_columns = {
        "held_out": held_out,
        "train_tokens": lit(model.lexicon.n_tokens).cast("long"),
    }
    scores = score_texts(docs, model).withColumns(fold_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Round-trip all pages through WARC archives and return each page's record and payload metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    write_archives(
        read_table(spark, tables, "pages"), archive_dir, datetime.now(timezone.utc)
    )
    transactions = assemble_transactions(
        read_records(spark, archive_dir, keep_responses=False)
    )
    captures = materialize(
        transactions.selectExpr(
            f"bigint(str_to_map(string(metadata[0].payload), '\\r\\n', ': ')['{PAGE_ID_FIELD}']) AS page_id",
            "coalesce(capture.refers_to, capture_id) AS response_id",
            *(
                f"capture.{name}"
                for name in ("record_type", "payload_bytes", "payload_digest")
            ),
            "1 + size(requests) + size(metadata) AS n_records",
        )
    )
    responses = captures.where("record_type = 'response'").selectExpr(
        "response_id", "page_id AS response_page_id", "payload_bytes", "payload_digest"
    )
    pages = captures.drop("payload_bytes", "payload_digest").join(
        responses, "response_id"
    )
    pages = derive(
        pages, refers_to="if(record_type = 'revisit', response_page_id, NULL)"
    )
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "n_records",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return group_exact_duplicates(
        read_table(spark, tables, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate group and match count (80% Jaccard threshold, five-word shingles)."""
    return group_near_duplicates(read_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into training sequences, counting one token per word plus an end-of-document token."""
    return pack_sequences(
        read_table(spark, tables, "documents"), word_count("text") + 1
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the terms in its URL."""
    classified = classify_urls(read_table(spark, tables, "pages"), SITE_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "hits.strict_hits",
        "hits.soft_hits",
    )


def shuffled_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for data loaders to verify."""
    checks = aliased_columns(
        size="coalesce(octet_length(text), 0) + 1L",
        text_crc32="crc32(coalesce(text, ''))",
    )
    sharded = assign_shards(
        materialize(read_table(spark, tables, "documents").select("doc_id", *checks)),
        SHARDS,
    )
    # Shards are balanced by row count, so adding a shard would redistribute rows across all of them.
    sharded = derive(sharded, law="'rows'", grown_shard="int(NULL)")
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, tables, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.where("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the number of words sampled from each document for the training mix."""
    mix = mix_sources(
        read_table(spark, tables, "documents"), word_count("text"), TRAINING_MIX
    )
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language using profiles trained on the labels of four of the five folds."""
    docs = read_table(spark, tables, "documents")
    held_out = _in_fold(0)
    predictions = identify_languages(
        docs.select("doc_id", "text"), train_language_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy"
    )
