"""Language identification by cross-parsing entropy.

A text is split into the longest phrases found in each language's sample. Encoding a phrase's position
in a sample of ``m`` bytes costs ``log2(m)`` bits, which makes phrase counts comparable across samples
of different sizes. The language with the lowest total cost is predicted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    row_number,
    xxhash64,
)

from tradeledger.llm.cross_parsing import (
    PADDING,
    count_phrases,
    letter_windows,
    build_phrase_tables,
)
from tradeledger.llm.texts import chunk_slices
from tradeledger.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_LETTER = r"\p{L}"
_PREDICTION_SCHEMA = "lang_pred string, score double, entropy double"


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language ``names``, with each sample's cost per phrase (``phrase_bits``) and broadcast ``automata``."""

    names: list[str]
    phrase_bits: np.ndarray
    automata: Broadcast


def _sample_windows(rows: pa.Table, sample_bytes: int, seed: int) -> pa.Table:
    """Randomly sample distinct windows from one language's texts, up to ``sample_bytes`` in total."""
    texts = rows["text"].combine_chunks()
    windows = np.unique(
        np.concatenate(
            [letter_windows(texts[chunk])[0] for chunk in chunk_slices(texts)]
        ),
        axis=0,
    )
    shuffled = np.random.default_rng(seed).permutation(windows)
    return pa.table(
        {
            "lang": rows["lang"][:1],
            "sample": [shuffled[shuffled != PADDING][:sample_bytes].tobytes()],
        }
    )


def _select_sample_keys(labelled: DataFrame, sample_texts: int) -> DataFrame:
    """Select up to ``sample_texts`` distinct text hashes (``draw``) per language, enforcing ``MAX_LANGUAGES``."""
    text_hashes = materialize(labelled.select("lang", "draw").distinct())
    lang_counts = materialize(text_hashes.groupBy("lang").count())
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned.")
    # Downsample to a few times the sample size first, so that no task has to sort an entire language.
    downsampled = text_hashes.join(broadcast(lang_counts), "lang").where(
        f"draw % greatest(1, count DIV {2 * sample_texts}) = 0"
    )
    ranked = downsampled.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return ranked.where(col("rank") <= sample_texts).select("lang", "draw")


def train_language_profiles(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_texts: int = 256,
    sample_bytes: int = 32_768,
    seed: int = 0,
) -> LanguageProfiles:
    """Build a suffix automaton for each language from a bounded sample of its texts.

    Each sample has up to ``sample_bytes`` from at most ``sample_texts`` distinct texts. Texts are selected
    by a seeded content hash, so sampling is independent of row order and partitioning. Rows with a null
    label or no letters are ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    labelled = docs.select(
        col(lang_col).cast("string"), col(text_col).cast("string")
    ).toDF("lang", "text")
    labelled = labelled.where(col("lang").isNotNull() & col("text").rlike(_LETTER))
    labelled = labelled.withColumn("draw", xxhash64("text", lit(seed)))
    texts = labelled.join(
        broadcast(_select_sample_keys(labelled, sample_texts)), ["lang", "draw"]
    ).distinct()
    samples_df = texts.groupBy("lang").applyInArrow(
        lambda rows: _sample_windows(rows, sample_bytes, seed),
        "lang string, sample binary",
    )
    samples = dict(sorted(samples_df.collect()))
    automata = docs.sparkSession.sparkContext.broadcast(
        [build_phrase_tables(sample) for sample in samples.values()]
    )
    # A phrase is encoded as either a position in the sample or one of 256 literal bytes.
    return LanguageProfiles(
        list(samples),
        np.log2([len(sample) + 256 for sample in samples.values()]),
        automata,
    )


def _predict(
    texts: pa.Array, names: Sequence[str], phrase_bits: np.ndarray, automata: Sequence
) -> pa.StructArray:
    lang_indices = np.full(len(texts), len(names))
    scores = np.zeros(len(texts))
    entropies = np.full(len(texts), np.nan)
    valid_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _LETTER).fill_null(False)
    )
    if len(valid_indices) and names:
        windows, text_indices = letter_windows(texts.take(valid_indices))
        windows = np.asfortranarray(windows)
        phrase_counts = np.stack(
            [
                np.bincount(text_indices, count_phrases(windows, *tables))
                for tables in automata
            ],
            axis=1,
        )
        bits = phrase_counts * phrase_bits
        min_bits = bits.min(axis=1)
        lang_indices[valid_indices] = bits.argmin(axis=1)
        scores[valid_indices] = 1 / np.exp2(
            (min_bits[:, None] - bits) / phrase_bits.mean()
        ).sum(axis=1)
        # Exclude the last phrase from the entropy: it ends at the end of the text, not at a mismatch.
        n_bytes = np.bincount(text_indices, np.count_nonzero(windows, axis=1))
        entropies[valid_indices] = (
            min_bits - phrase_bits[lang_indices[valid_indices]]
        ) / n_bytes
    columns = [
        pa.array([*names, UNDETERMINED]).take(lang_indices),
        scores,
        pa.array(entropies, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "entropy"])


def _prediction_column(text: Column, profiles: LanguageProfiles) -> Column:
    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        profile_args = profiles.names, profiles.phrase_bits, profiles.automata.value
        return pa.concat_arrays(
            [_predict(texts[chunk], *profile_args) for chunk in chunk_slices(texts)]
        )

    return predict(text.cast("string"))


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``entropy``, computed from each row's full text without a shuffle.

    ``score`` is the predicted language's normalised weight, where each extra phrase halves a language's weight.
    ``entropy`` is that language's cost in bits per byte: about 2 to 4 for prose in the language, and much
    higher for gibberish or another script. Ties are broken by language name in code point order.

    Text that is null or has no letters gets ``und`` with score 0 and null entropy, as does all text if
    ``profiles`` is empty. Duplicate rows get the same prediction, and empty input returns no rows.
    Existing columns with the same names are overwritten.
    """
    predictions = docs.withColumn(
        "lang_pred", _prediction_column(col(text_col), profiles)
    )
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score", "entropy")}
    )


def drop_unidentified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    text_col: str = "text",
    max_entropy: float = 6.0,
) -> DataFrame:
    """Keep rows whose text contains a letter and has an entropy of at most ``max_entropy`` in its predicted language.

    If ``profiles`` is empty, entropy cannot be computed and only rows without letters are dropped.
    """
    text = col(text_col)
    entropy = coalesce(_prediction_column(text, profiles)["entropy"], lit(0.0))
    return docs.where(text.rlike(_LETTER) & (entropy <= max_entropy))
