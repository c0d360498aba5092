"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary, which is simply text in that language. A
document is compressed with each dictionary and assigned the language with the smallest output.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from riskloom.llm.frames import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_EXCERPT_CHARS = 256
_COMPRESSION_LEVEL = 5

# Compress in chunks; otherwise a long text mostly matches itself rather than the dictionary.
_CHUNK_BYTES = 2048


def fit_dictionaries(
    labelled_df: DataFrame, excerpts_per_language: int = 1024, seed: int = 42
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` value from a bounded sample of rows.

    Hash-based sampling takes one 256-character excerpt from each of up to ``excerpts_per_language``
    documents. Rows with a null ``lang`` or no letters are ignored, and duplicates count once.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    valid_df = labelled_df.where(col("lang").isNotNull() & _has_letter(col("text")))
    counts = (
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}

    def uniform_hash(salt: str) -> Column:
        return shiftrightunsigned(xxhash64(lit(seed), lit(salt), "text"), 11) / 2.0**53

    # "place" approximates a text's rank within its language, which stratifies the sample.
    n_texts = create_map(*(lit(value) for pair in counts for value in pair))[
        col("lang")
    ]
    start = uniform_hash("start") * greatest(length("text") - _EXCERPT_CHARS, lit(0))
    excerpts = valid_df.select(
        "lang",
        substring("text", start.cast("int") + 1, _EXCERPT_CHARS).alias("excerpt"),
        (uniform_hash("place") * n_texts).alias("place"),
    )
    sample = excerpts.where(col("place") < excerpts_per_language).distinct()
    sample = (
        sample.orderBy("place", "lang")
        .limit(excerpts_per_language * len(counts))
        .toArrow()
    )
    excerpts_by_lang = defaultdict(list)
    for language, excerpt in zip(
        sample["lang"].to_pylist(), _lowercase_bytes(sample["excerpt"])
    ):
        excerpts_by_lang[language].append(excerpt)
    return {
        language: b" ".join(texts)
        for language, texts in sorted(excerpts_by_lang.items())
    }


def identify_languages(
    documents: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``best_language``, ``margin`` and ``language`` columns based only on the full text.

    ``margin`` (0 to 1) is the best language's relative reduction in compressed size over the
    runner-up. With a single language, the baseline is an empty dictionary. Ties are broken by code
    point order. ``language`` is the best language, or ``und`` if the margin is below
    ``min_margin``. If the text is null or has no letters, or there are no dictionaries, both
    language columns are ``und`` and the margin is 0.
    """
    languages = sorted(dictionaries)
    contents = [dictionaries[language] for language in languages]

    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_build_compressor(content) for content in contents]
        if len(compressors) == 1:
            compressors.append(_build_compressor(b""))
        for texts in batches:
            results = (
                _classify_text(text, languages, compressors)
                for text in _lowercase_bytes(texts)
            )
            best_langs, margins = zip(*results)
            yield pa.StructArray.from_arrays(
                [best_langs, margins], ["best_language", "margin"]
            )

    udf = arrow_udf(
        classify, "best_language string, margin double"
    ).asNondeterministic()
    text = make_valid_utf8("text")
    classified_df = with_struct_fields(documents, udf(when(_has_letter(text), text)))
    accepted_lang = when(col("margin") >= min_margin, col("best_language"))
    return classified_df.withColumn("language", accepted_lang.otherwise(UNDETERMINED))


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _lowercase_bytes(texts: pa.Array) -> Iterator[bytes | None]:
    return (text.as_py() for text in pc.utf8_lower(texts).cast(pa.large_binary()))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, dictionary, write_content_size=False
    )


def _classify_text(
    text: bytes | None,
    languages: list[str],
    compressors: list[zstandard.ZstdCompressor],
) -> tuple[str, float]:
    if not text or not languages:
        return UNDETERMINED, 0.0
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    sizes = [
        sum(len(compressor.compress(chunk)) for chunk in chunks)
        for compressor in compressors
    ]
    best_index = min(range(len(languages)), key=sizes.__getitem__)
    best_size = sizes.pop(best_index)
    return languages[best_index], max(0.0, 1 - best_size / min(sizes))
