"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.llm.exact_dedup import drop_exact_duplicates
from tradeledger.llm.jaccard_join import drop_near_duplicates
from tradeledger.llm.language_id import drop_unidentified, train_language_profiles
from tradeledger.llm.mixing import sample_mixed_documents
from tradeledger.llm.packing import pack_sequences
from tradeledger.llm.queries import TRAINING_MIX, read_table
from tradeledger.llm.texts import word_count
from tradeledger.scratch import new_scratch_path, scratch_scope


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labeled documents and drop texts that match no profile.

    Null texts and texts without letters are also dropped. The filter depends only on the full text,
    so nulls in other columns have no effect and duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_profiles(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest ``doc_id`` in each group.

    Null text is treated as empty. Duplicate rows are kept once, and rows with a null ID are dropped.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each connected component of near-duplicate documents.

    Two documents match if their five-word shingles have a Jaccard similarity of at least 80 percent.
    Null and empty texts never match and are kept. Duplicate rows are kept once, and rows with a null
    ID are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample whole documents according to the training mix, returning each zero, one or two times.

    A null source is treated as a separate source. Duplicate rows count as one document. Texts without
    words and rows with a null ID are never sampled.
    """
    return sample_mixed_documents(docs, word_count("text"), TRAINING_MIX)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a position in a training sequence.

    The token count is the word count plus one end-of-text token, so a null or empty text has one token.
    Texts that exceed the maximum sequence length are split into chunks.
    """
    return pack_sequences(docs, word_count("text") + 1)


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources_by_weight),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
