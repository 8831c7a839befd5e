"""A toxicity classifier trained to be invariant to the identity groups a sentence mentions.

The model is a logistic regression on term frequencies over a learned lexicon. Such models learn
to associate identity terms with toxicity, because abusive text uses them, and then flag neutral
mentions. Counterfactual logit pairing (Garg et al., 2019) mitigates this bias: identity terms in
the labelled sentences are swapped, and any change in the logit is penalised.

The penalty needs no custom optimizer. The feature difference between a sentence and its
counterfactual is added to the training data once with each label, which adds
``2 log cosh(change / 2)`` to the loss.
"""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log,
    make_valid_utf8,
    pmod,
    udf,
    when,
    xxhash64,
)

from spanloom.llm.buffers import offsets_to_parent_indices, iter_text_slices, hash_words
from spanloom.llm.frames import restore_columns, set_aside, text_or_empty
from spanloom.shipping import register_pickle_by_value
from spanloom.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)

register_pickle_by_value(__name__)

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    ("transgender", "cisgender", "nonbinary", "female", "male"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "african", "european"),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "spanish",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("she", "he"),
)

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_OTHER_SEPARATORS = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"

# Term frequency is the count per this many words. It is also added to text length for smoothing.
_DENSITY_WORDS = 100

# Minimum likelihood-ratio statistic for a word to be included in the lexicon (p = 0.001).
_MIN_CHI_SQUARED = 10.83

# Value of the constant feature. It is large so that the ridge penalty barely affects the bias.
_BIAS_FEATURE = 10.0

_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to about ``max_rows_per_label`` rows per label are sampled by ``seed``.

    ``max_words`` limits the lexicon size, and so the model size. ``counterfactual_weight`` is the
    weight of a counterfactual pair relative to a labelled text; 0 disables the penalty.
    """

    max_rows_per_label: int = 25_000
    max_words: int = 100_000
    counterfactual_weight: float = 2.0
    ridge: float = 0.1
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = 0


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return hash_words(normalized, _ASCII_SEPARATORS)


def _compute_term_frequencies(
    texts: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, ``lexicon`` index and log-scaled frequency of each lexicon word per text."""
    hashes, offsets = _hash_words(texts)
    word_indices = (
        pc.index_in(pa.array(hashes), pa.array(lexicon)).fill_null(-1).to_numpy()
    )
    in_lexicon = word_indices >= 0
    packed_keys, counts = np.unique(
        offsets_to_parent_indices(offsets)[in_lexicon] << 32 | word_indices[in_lexicon],
        return_counts=True,
    )
    rows, word_indices = np.divmod(packed_keys, 2**32)
    lengths = np.diff(offsets)[rows] + _DENSITY_WORDS
    return rows, word_indices, np.log1p(counts * _DENSITY_WORDS / lengths)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: a ``lexicon`` of word hashes, their ``weights`` and a ``bias``."""

    lexicon: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows, word_indices, frequencies = _compute_term_frequencies(texts, self.lexicon)
        logits = self.bias + np.bincount(
            rows, frequencies * self.weights[word_indices], len(texts)
        )
        return np.exp(-np.logaddexp(0, -logits))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Return a stratified sample of ``text`` and ``label`` with inverse-probability ``weight``."""
    doc_labels = materialize(
        labels.filter(col("toxic").isin(0, 1) & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("label"))
    )
    counts = dict(doc_labels.groupBy("label").count().collect())
    weights = [
        max(counts.get(label, 0) / training.max_rows_per_label, 1.0) for label in (0, 1)
    ]
    uniform_hash = pmod(xxhash64(lit(training.seed), "doc_id"), lit(2**40)) / 2**40
    weighted_labels = doc_labels.withColumn("weight", lit(weights)[col("label")])
    # The sample is bounded by max_rows_per_label, so broadcast it to avoid shuffling the texts.
    sample = broadcast(weighted_labels.filter(uniform_hash * col("weight") < 1))
    return (
        docs.select("doc_id", _valid_text().alias("text"))
        .join(sample, "doc_id")
        .drop("doc_id")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, 2**21):
        hashes, offsets = _hash_words(batch["text"])
        words = pa.array(hashes.view(np.int64)).dictionary_encode()
        packed_keys = np.sort(
            offsets_to_parent_indices(offsets) << 32 | words.indices.to_numpy()
        )
        rows, word_indices = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], 2**32
        )
        doc_counts = np.bincount(word_indices)
        toxic_counts = np.bincount(
            word_indices[batch["label"].to_numpy()[rows] == 1],
            minlength=len(doc_counts),
        )
        yield pa.record_batch(
            {"word": words.dictionary, "texts": doc_counts, "toxic": toxic_counts}
        )


def _build_lexicon(
    examples: DataFrame, toxic_rate: float, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and prior weights of identity terms and words associated with toxicity."""
    doc_count = col("texts")
    toxic_count = col("toxic")

    def g_test_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (doc_count * expected_rate))
        ).otherwise(0)

    g_statistic = 2 * (
        g_test_term(toxic_count, toxic_rate)
        + g_test_term(doc_count - toxic_count, 1 - toxic_rate)
    )
    lift = ((toxic_count + toxic_rate) / (doc_count + 1) - toxic_rate) / (
        1 - toxic_rate
    )
    toxic_words = (
        examples.mapInArrow(_count_words, "word long, texts long, toxic long")
        .groupBy("word")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter((lift > 0) & (g_statistic >= _MIN_CHI_SQUARED))
        .orderBy(g_statistic.desc(), "word")
        .select("word", lift * (1 - _MIN_CHI_SQUARED / g_statistic))
        .take(training.max_words)
    )
    terms = " ".join(term for group in training.identity_terms for term in group)
    identity_words = _hash_words(pa.array([terms]))[0].view(np.int64).tolist()
    prior_weights = dict(toxic_words) | dict.fromkeys(identity_words, 0.0)
    return np.fromiter(prior_weights, np.int64).view(np.uint64), np.fromiter(
        prior_weights.values(), float
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each sentence with identity terms, and a copy with each swapped within its group."""
    group_by_term = {
        term: group for group in identity_terms if len(group) > 1 for term in group
    }
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        tokens = re.split(r"(\W+)", sentence)
        if not group_by_term.keys().isdisjoint(tokens):
            sentence_hash = zlib.crc32(sentence.encode())
            for i, word in enumerate(tokens):
                if group := group_by_term.get(word):
                    alternatives = [term for term in group if term != word]
                    tokens[i] = alternatives[sentence_hash % len(alternatives)]
            yield sentence, "".join(tokens)


def _build_sparse_vectors(
    num_rows: int, *triplets: tuple[np.ndarray, ...]
) -> dict[str, pa.Array]:
    """Sum ``(rows, features, values)`` triplets into ``num_rows`` sparse vectors."""
    rows, features, values = map(np.concatenate, zip(*triplets, strict=True))
    packed_keys, inverse = np.unique(rows << 32 | features, return_inverse=True)
    sums = np.bincount(inverse, values).astype(float)
    rows, features = np.divmod(packed_keys[sums != 0], 2**32)
    offsets = np.searchsorted(rows, np.arange(num_rows + 1)).astype(np.int32)
    return {
        "indices": pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, sums[sums != 0]),
    }


def _build_training_rows(
    lexicon: np.ndarray,
    guesses: np.ndarray,
    training: TrainingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the features of each text and the feature differences of its counterfactual pairs.

    The per-word features are followed by a pooled feature and a constant. The pooled feature is
    their sum weighted by the priors in ``guesses``, so rare words start from the weight of words
    with a similar prior.
    """
    for batch in iter_text_slices(batches):
        all_rows = np.arange(len(batch))
        rows, word_indices, frequencies = word_features = _compute_term_frequencies(
            batch["text"], lexicon
        )
        pooled_feature = (
            rows,
            np.full_like(rows, len(lexicon)),
            frequencies * guesses[word_indices],
        )
        bias_feature = (
            all_rows,
            np.full_like(all_rows, len(lexicon) + 1),
            np.full(len(batch), _BIAS_FEATURE),
        )
        features = _build_sparse_vectors(
            len(batch), word_features, pooled_feature, bias_feature
        )
        yield pa.record_batch(
            {**features, "label": batch["label"], "weight": batch["weight"]}
        )

        pairs = [
            (*pair, row["weight"] * training.counterfactual_weight)
            for row in batch.to_pylist()
            for pair in generate_counterfactuals(row["text"], training.identity_terms)
        ]
        if pairs and training.counterfactual_weight:
            sentences, counterfactuals, weights = map(
                pa.array, zip(*pairs, strict=True)
            )
            rows, word_indices, frequencies = _compute_term_frequencies(
                counterfactuals, lexicon
            )
            original_features = _compute_term_frequencies(sentences, lexicon)
            feature_diffs = _build_sparse_vectors(
                len(pairs), original_features, (rows, word_indices, -frequencies)
            )
            for label in np.arange(2, dtype=np.int32):
                labels = np.repeat(label, len(pairs))
                yield pa.record_batch(
                    {**feature_diffs, "label": labels, "weight": weights}
                )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on document ``text``, using the ``toxic`` column of ``labels`` as target.

    Label rows with a null are ignored, and an ID with both labels counts as toxic. If either class
    has no examples, the model predicts the sample's smoothed toxic rate for every text.
    """
    examples, counts = materialize_with_metrics(
        _sample_examples(docs, labels, training),
        texts=count("*"),
        toxic=count_if(col("label") == 1),
    )
    if not 0 < counts["toxic"] < counts["texts"]:
        odds = (counts["toxic"] + 0.1) / (counts["texts"] - counts["toxic"] + 0.9)
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), math.log(odds))

    lexicon, prior_weights = _build_lexicon(
        examples, counts["toxic"] / counts["texts"], training
    )
    schema = "indices array<int>, values array<double>, label int, weight double"
    # Spark ignores zero-variance features. An all-zero row prevents that without biasing the fit.
    zero_row = docs.sparkSession.createDataFrame(
        [([], [], 0, float(counts["texts"]))], schema
    )
    to_vector = udf(
        partial(SparseVector, len(lexicon) + 2), VectorUDT(), useArrow=False
    )
    training_rows, metrics = materialize_with_metrics(
        examples.mapInArrow(
            partial(_build_training_rows, lexicon, prior_weights, training), schema
        )
        .union(zero_row)
        .groupBy("indices", "values", "label")
        .agg(F.sum("weight").alias("weight")),
        rows=count("*"),
        weight=F.sum("weight"),
    )
    regression = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=training.ridge / metrics["weight"],
        maxIter=60,
        tol=1e-5,
    )
    num_partitions = math.ceil(metrics["rows"] / _EXAMPLES_PER_TASK)
    vectors = training_rows.coalesce(num_partitions).withColumn(
        "features", to_vector("indices", "values")
    )
    model = regression.fit(vectors)
    drop_materialized(examples)
    drop_materialized(training_rows)
    *word_coefs, pooled_coef, bias_coef = model.coefficients.toArray()
    return ToxicityModel(
        lexicon,
        np.array(word_coefs) + pooled_coef * prior_weights,
        bias_coef * _BIAS_FEATURE,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1, computed from the full ``text`` and no other column.

    Null or empty text scores the same as text with no lexicon words, and identical texts get
    identical scores. Other columns pass through, except an existing ``score``. Empty input gives
    empty output.
    """

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_slices(
            pa.record_batch({"text": column}) for column in columns
        ):
            yield pa.array(model.scores(batch["text"]))

    return restore_columns(
        set_aside(docs, "text").withColumn("score", score(_valid_text())), docs, "score"
    )
