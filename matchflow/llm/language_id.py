"""Compression-based language identification: picks the language whose dictionary compresses a text best.

Each language gets a zstandard raw-content dictionary: plain sample text that the compressor can back-reference.
See Benedetto et al., "Language trees and zipping" (2002).
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.columns import restore_columns, stash_columns, text_or_empty
from matchflow.llm.sampling import sampling_columns, sample_texts
from matchflow.llm.words import slice_batches

UNDETERMINED = "und"
MAX_MODEL_BYTES = 64_000_000

# Compress in chunks, since a long text would soon back-reference itself rather than the dictionary.
_CHUNK_BYTES = 2048
# Without compressible padding, a short chunk would be stored uncompressed under every dictionary.
_PADDING = bytes(48)
_NON_LETTER_BYTES = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
_PREDICTION_TYPE = pa.struct([("best_lang", pa.string()), ("margin", pa.float64())])


def fit_dictionaries(
    labelled_df: DataFrame,
    texts_per_language: int = 400,
    bytes_per_language: int = 300_000,
) -> dict[str, bytes]:
    """Build a dictionary for each non-null `lang` from a bounded sample of its full `text` values.

    The sample consists of the language's distinct texts with the smallest hashes, capped at
    `texts_per_language` and `bytes_per_language`, and reduced further if the total across languages would
    exceed `MAX_MODEL_BYTES`. It does not depend on ids, row order or duplicates. Texts without letters
    are excluded. Languages are ordered by descending text count.
    """
    texts_df = stash_columns(labelled_df, "text", "lang").select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    candidates_df = texts_df.filter(F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").alias("label"), *sampling_columns()
    )
    samples = sample_texts(
        texts_df, candidates_df, texts_per_language, bytes_per_language, MAX_MODEL_BYTES
    )
    return {
        lang: b"".join(map(_normalize_text, texts)) for lang, texts in samples.items()
    }


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Predict each document's language by compressing its full text with every dictionary.

    Texts are first lower-cased and stripped of ASCII digits and punctuation. Adds these columns:

    - `best_lang`: the language with the smallest compressed size. Ties go to the first in `dictionaries`.
    - `margin`: the relative size reduction, from 0 to 1, over the runner-up, which may be the baseline
      of compressing without a dictionary.
    - `language`: `best_lang`, or `und` if the margin is below `min_margin`.

    If the text is null or has no letters, or `dictionaries` is empty, both language columns are `und` and
    the margin is 0. Only `text` is read, so duplicate rows get the same result.
    """
    broadcast_dictionaries = docs.sparkSession.sparkContext.broadcast(
        dict(dictionaries)
    )

    @F.arrow_udf("struct<best_lang: string, margin: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(
                _predict_languages(
                    batch["text"].to_pylist(), broadcast_dictionaries.value
                ),
                _PREDICTION_TYPE,
            )

    predictions_df = (
        stash_columns(docs, "text")
        .withColumn("verdict", classify(text_or_empty()))
        .select("*", "verdict.*")
    )
    language = F.when(F.col("margin") >= min_margin, F.col("best_lang")).otherwise(
        UNDETERMINED
    )
    return restore_columns(
        predictions_df.withColumn("language", language),
        docs,
        "language",
        "best_lang",
        "margin",
    )


def _normalize_text(text: str) -> bytes:
    return b" ".join(
        [b"", *text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split(), b""]
    )


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    # Words are short, so even four-byte matches help distinguish languages.
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=17,
        chain_log=17,
        search_log=2,
        min_match=4,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _predict_languages(
    texts: list[str], dictionaries: Mapping[str, bytes]
) -> list[tuple[str, float]]:
    """Return `(language, margin)` for each text.

    Dictionaries are applied one at a time, so memory does not grow with the number of languages.
    """
    chunks_per_text = [
        [
            data[start : start + _CHUNK_BYTES] + _PADDING
            for start in range(0, len(data), _CHUNK_BYTES)
        ]
        for data in map(_normalize_text, texts)
    ]

    def compute_compressed_sizes(sample: bytes) -> np.ndarray:
        compress = _build_compressor(sample).compress
        return np.array(
            [sum(map(len, map(compress, chunks))) for chunks in chunks_per_text], float
        )

    best_langs = np.full(len(texts), UNDETERMINED, object)
    best_sizes = np.full(len(texts), np.inf)
    runner_up_sizes = compute_compressed_sizes(b"")
    for lang, sample in dictionaries.items():
        sizes = compute_compressed_sizes(sample)
        best_langs[sizes < best_sizes] = lang
        best_sizes, runner_up_sizes = np.minimum(sizes, best_sizes), np.minimum(
            runner_up_sizes, np.maximum(sizes, best_sizes)
        )
    predictions = zip(
        texts, best_langs, np.maximum(1 - best_sizes / runner_up_sizes, 0)
    )
    return [
        (lang, margin) if any(map(str.isalpha, text)) else (UNDETERMINED, 0.0)
        for text, lang, margin in predictions
    ]
