"""Document quality classifier: ordinal regression of graded ratings on hashed text features.

Content features are the presence of terms and stems. Style features are the relative frequencies
of word shapes and repetitions. Feature hashes keep all 64 bits and the model stores only the
selected ones, so a long text does not accumulate weight through hash collisions.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    col,
    desc,
    expr,
    inline,
    lit,
    log,
    when,
    xxhash64,
)

from riskloom.llm.arrays import (
    TokenizedTexts,
    binary_array,
    find_equal_runs,
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_run_ids,
    mix64,
    text_udf,
)
from riskloom.llm.frames import store, with_struct_fields
from riskloom.llm.ordinal import SparseRows, fit_cumulative_logit, tail_probabilities

MAX_GRADES = 32

_STEM_BYTES = (4, 5, 6)
_MIN_DOCUMENT_FREQUENCY = 3

# Relative frequencies are below 1, so scale them up to penalise them less than term features.
_TERM_FREQUENCY_SCALE = 4.0


@dataclass(frozen=True)
class QualityModel:
    """Ascending ``grades``, the ``thresholds`` between them, and a weight per sorted feature hash."""

    grades: np.ndarray
    thresholds: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_training_rows: int = 16_000,
    max_features: int = 1024,
    l1: float = 1.0,
) -> QualityModel:
    """Fit a quality model on the documents labelled in ``ratings`` (``doc_id``, integer ``grade``).

    Training uses a hash-based sample of at most ``max_training_rows`` rated documents and the
    ``max_features`` features most associated with the grade. Only that matrix is collected to the
    driver. Ratings containing a null are ignored, and duplicate ratings resolve to the lowest grade.
    """
    labels = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL")
    labels = labels.groupBy("doc_id").agg(F.min("grade").alias("grade"))
    sampled_labels = labels.orderBy(xxhash64("doc_id")).limit(max_training_rows)
    sample = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    sample = sample.groupBy("doc_id", "grade").agg(F.max("text").alias("text"))
    features_udf = text_udf(
        _extract_feature_lists, "array<struct<hash: long, value: float>>"
    )
    sample = store(
        sample.select("doc_id", "grade", features_udf("text").alias("features"))
    )

    hashes, contrasts = _select_features(sample, max_features)
    selected_features = expr(
        f"filter(features, f -> f.hash IN ({', '.join(['NULL', *map(str, hashes)])}))"
    )
    training_df = sample.select("doc_id", "grade", selected_features.alias("features"))
    features, row_grades = _collect_matrix(training_df, hashes, contrasts)
    grades, levels = np.unique(row_grades, return_inverse=True)
    weights, thresholds = fit_cumulative_logit(features, levels, l1)
    return QualityModel(grades, thresholds, hashes, weights * contrasts)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``selected``.

    A document is selected if its tail probability is at least ``min_probability``. Null texts and
    texts without words get the lowest grade and probability 0, and are not selected. For all other
    texts, a model trained on a single grade predicts that grade, and a model trained without
    ratings predicts ``min_grade``, so they pass the filter.
    """
    scored = with_struct_fields(documents, _build_scoring_udf(model, min_grade)("text"))
    return scored.withColumn("selected", col("tail_probability") >= min_probability)


def select_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter to the rows that ``score_quality`` selects, preserving the input schema."""
    return documents.where(
        _build_scoring_udf(model, min_grade)("text")["tail_probability"]
        >= min_probability
    )


def _build_scoring_udf(model: QualityModel, min_grade: int):
    schema = "expected_grade double, tail_probability double"
    return text_udf(partial(_score_texts, model, min_grade), schema)


def _score_texts(model: QualityModel, min_grade: int, texts: pa.Array) -> pa.Array:
    row_ids, hashes, values = _extract_features(texts, model.hashes)
    weighted_values = model.weights[np.searchsorted(model.hashes, hashes)] * values
    tail_probs = tail_probabilities(
        np.bincount(row_ids, weighted_values, len(texts)), model.thresholds
    )
    grades = model.grades if len(model.grades) else np.array([min_grade])
    has_words = TokenizedTexts.split(texts).counts > 0
    expected_grades = np.where(has_words, -np.diff(tail_probs) @ grades, grades[0])
    min_grade_probs = tail_probs[:, np.searchsorted(grades, min_grade)] * has_words
    return pa.StructArray.from_arrays(
        [expected_grades, min_grade_probs], ["expected_grade", "tail_probability"]
    )


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by chi-squared against the grade; return sorted hashes and contrasts.

    A contrast is the log ratio of a feature's highest to lowest frequency across grades.
    """
    grade_counts = sample.groupBy("grade").count().orderBy("grade").take(MAX_GRADES + 1)
    if len(grade_counts) > MAX_GRADES:
        raise ValueError(f"grade has more than {MAX_GRADES} values")
    n_rows = sum(count for _, count in grade_counts)
    chi_squared, lifts = lit(0.0), []
    for grade, count in grade_counts:
        observed = F.sum(when(col("grade") == grade, col("value")).otherwise(0))
        expected = F.sum("value") * (count / n_rows)
        chi_squared += (observed - expected) ** 2 / expected
        lifts.append((observed + 0.5) / (expected + 0.5))
    contrast = log(array_max(array(*lifts)) / array_min(array(*lifts)))
    feature_stats = (
        sample.select("grade", inline("features"))
        .groupBy("hash")
        .agg(
            F.count("*").alias("n"),
            F.round(chi_squared, 6).alias("chi_squared"),
            F.round(contrast, 6).alias("contrast"),
        )
    )
    top_features = feature_stats.where(col("n") >= _MIN_DOCUMENT_FREQUENCY).orderBy(
        desc("chi_squared"), "hash"
    )
    top_features = top_features.limit(max_features).toArrow().sort_by("hash")
    return top_features["hash"].to_numpy(), top_features["contrast"].to_numpy()


def _collect_matrix(
    training_df: DataFrame, hashes: np.ndarray, contrasts: np.ndarray
) -> tuple[SparseRows, list[int]]:
    """Collect the features and grades, packed on the executors and fetched one partition at a time.

    Scaling by contrast penalises weights on uninformative words, which would otherwise accumulate
    over a long text.
    """
    entry_dtype = np.dtype(
        [("column", np.min_scalar_type(len(hashes))), ("value", np.float32)]
    )

    @arrow_udf("binary")
    def pack(feature_lists: pa.Array) -> pa.Array:
        features = feature_lists.flatten()
        entries = np.empty(len(features), entry_dtype)
        entries["column"] = np.searchsorted(hashes, features.field("hash").to_numpy())
        entries["value"] = (
            features.field("value").to_numpy() * contrasts[entries["column"]]
        )
        offsets = (
            lengths_to_offsets(feature_lists.value_lengths().to_numpy())
            * entry_dtype.itemsize
        )
        return binary_array(entries.view(np.uint8), offsets)

    packed = store(training_df.withColumn("features", pack("features"))).orderBy(
        "doc_id"
    )
    data, counts, grades = bytearray(), [], []
    for _, grade, features in packed.toLocalIterator():
        data += features
        counts.append(len(features) // entry_dtype.itemsize)
        grades.append(grade)
    entries = np.frombuffer(data, entry_dtype)
    return (
        SparseRows(np.array(counts), entries["column"], entries["value"], len(hashes)),
        grades,
    )


def _build_byte_table(translations: dict[str, str], default: np.ndarray) -> np.ndarray:
    table = default.astype(np.uint8)
    for source_chars, target_chars in translations.items():
        table[list(source_chars.encode())] = list(target_chars.encode())
    return table


_TERM_BYTES = _build_byte_table(
    {string.ascii_uppercase: string.ascii_lowercase, string.punctuation: " "},
    np.arange(256),
)
_SHAPE_BYTES = _build_byte_table(
    {string.ascii_uppercase: "A", string.ascii_lowercase: "a", string.digits: "0"},
    np.where(np.arange(256) < 128, np.arange(256), ord("a")),
)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    row_ids, hashes, values = _extract_features(texts)
    order = np.argsort(row_ids, kind="stable")
    entries = [hashes[order], values[order].astype(np.float32)]
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(texts)))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(entries, ["hash", "value"])
    )


def _extract_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each feature's row index, hash and value, optionally limited to ``vocabulary`` hashes."""
    data, offsets = flatten_bytes(texts)
    words = TokenizedTexts.split(texts)
    terms = TokenizedTexts.split(binary_array(_TERM_BYTES[data], offsets))
    families = [
        (terms, terms.hashes()),
        *((terms, terms.heads(n)) for n in _STEM_BYTES),
    ]
    families += [(words, _word_shapes(words)), (words, _repetition_flags(words))]
    features = []
    for family_id, (tokens, codes) in enumerate(families):
        row_ids = lengths_to_run_ids(tokens.counts)
        hashes = mix64(mix64(codes) + family_id).view(np.int64)
        if vocabulary is not None:
            in_vocabulary = pc.is_in(hashes, pa.array(vocabulary)).to_numpy(
                zero_copy_only=False
            )
            row_ids = row_ids[in_vocabulary]
            hashes = hashes[in_vocabulary]
        order = np.argsort(hashes, kind="stable")
        run_starts, counts = find_equal_runs(hashes[order], row_ids[order])
        row_ids = row_ids[order[run_starts]]
        hashes = hashes[order[run_starts]]
        frequencies = _TERM_FREQUENCY_SCALE * counts / tokens.counts[row_ids]
        features.append(
            (row_ids, hashes, frequencies if tokens is words else np.ones(len(row_ids)))
        )
    return [np.concatenate(column) for column in zip(*features)]


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode each word's first and last two bytes, mapping letters and digits to character classes."""
    first = words.starts[:-1]
    last = words.starts[1:] - 2
    positions = np.stack(
        [first, np.minimum(first + 1, last), np.maximum(last - 1, first), last], 1
    )
    return _SHAPE_BYTES[words.data[positions]].view("<u4").ravel().astype(np.uint64)


def _repetition_flags(words: TokenizedTexts) -> np.ndarray:
    """Flag each word: 1 if it repeats the previous word, plus 2 if it ends a repeated trigram."""
    row_ids = lengths_to_run_ids(words.counts)
    hashes = words.hashes()
    positions = np.arange(len(row_ids)) - words.firsts[row_ids]
    lag1, lag2 = (np.roll(hashes, lag) * (positions >= lag) for lag in (1, 2))
    trigrams = mix64(mix64(mix64(lag2 + row_ids.astype(np.uint64)) + lag1) + hashes)
    seen = np.ones(len(row_ids), bool)
    seen[np.unique(trigrams, return_index=True)[1]] = False
    return ((hashes == lag1) + 2 * seen).astype(np.uint64)
