"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample and applied in Spark to every subword of
every text. An extra "unknown" class is trained on enciphered passages (negative samples), so text in an unknown
language is not assigned to the closest known one. A holdout set is used to calibrate the probabilities, which depend
on text length, and to choose the rejection threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    desc,
    expr,
)

from cohortspark.llm.corpus import PassthroughColumns, broadcast_fields
from cohortspark.llm.texts import (
    SPACE,
    Texts,
    Words,
    lengths_to_offsets,
    iter_chunk_slices,
    expand_ranges,
)
from cohortspark.operators.partitions import repartition_small_input
from cohortspark.session import create_small_dataframe

UNDETERMINED = "und"

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_MAX_SUBWORD_BYTES = 4
_MAX_PASSAGE_CHARS = 256
_BLOCK_BYTES = 2**14
_PASSAGES_PER_NEGATIVE = 4
_MIN_UPDATES = 4096
_SAVED_SCHEMA = (
    "languages array<string>, embeddings binary, weights array<array<float>>, "
    "sharpness double, half_evidence double, threshold double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample contains at most ``passages`` passages of up to 256 characters each."""

    passages: int = 24_000
    max_languages: int = 256
    """Maximum number of languages to train on, most frequent first."""
    bucket_bits: int = 16
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 4.0
    min_score: float = 0.5
    """The calibrated probability that a prediction must exceed to be accepted."""
    max_strangers: float = 0.01
    """Maximum false positive rate on held-out negative text. The threshold is raised until this rate is met."""
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Its size is determined by the training config: 4 MB by default."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    """One row per hash bucket. Row 0 is padding and stays zero, as do the rows of unseen subwords."""
    weights: np.ndarray
    """One column per language, plus a final column for the unknown class."""
    sharpness: float = 1.0
    half_evidence: float = 0.0
    """The subword count at which a text's logits are scaled by one half."""
    threshold: float = 0.5

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        languages, embeddings, weights, *calibration = spark.read.parquet(path).first()
        embeddings = np.frombuffer(embeddings, np.float32).reshape(-1, len(weights))
        return cls(tuple(languages), embeddings, np.float32(weights), *calibration)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single Parquet row for reuse on other corpora. ``path`` must not already exist."""
        calibration = self.sharpness, self.half_evidence, self.threshold
        row = (
            self.languages,
            self.embeddings.tobytes(),
            self.weights.tolist(),
            *calibration,
        )
        create_small_dataframe(spark, [row], _SAVED_SCHEMA).write.parquet(path)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return probabilities with a row per lowercase text and a column per language. P(unknown) is 1 - row sum."""
        return self._calibrated(*self._logits(_normalize_whitespace(texts)))[:, :-1]

    def calibrate(
        self, texts: Texts, labels: np.ndarray, config: TrainingConfig
    ) -> "LanguageModel":
        """Fit the logit scaling to maximize holdout likelihood, and set the threshold from the holdout scores."""
        if not len(labels):
            return self
        logits, n_subwords = self._logits(texts)
        grid = product(2 ** np.arange(-1, 4.1, 0.5), 4.0 ** np.arange(5))
        model = max(
            (
                replace(self, sharpness=sharpness, half_evidence=half_evidence)
                for sharpness, half_evidence in grid
            ),
            key=lambda candidate: _noisy_label_log_likelihood(
                candidate._calibrated(logits, n_subwords), labels
            ),
        )
        is_negative = labels == len(self.languages)
        scores = model._calibrated(logits, n_subwords)[is_negative, :-1].max(axis=1)
        sizes = n_subwords[is_negative]
        cutoff = np.quantile(
            scores, 1 - config.max_strangers, method="inverted_cdf", weights=sizes + 1
        )
        return replace(model, threshold=max(self.threshold, float(cutoff)))

    def _logits(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros((len(texts.bounds) - 1, len(self.weights)))
        counts = np.zeros(len(texts.bounds) - 1)
        for start, buckets in _hash_subwords(texts, len(self.embeddings)):
            bounds = np.clip(texts.bounds - start, 0, buckets.shape[1])
            text_indices = np.flatnonzero(np.diff(bounds))
            vectors = sum(self.embeddings.take(row, axis=0) for row in buckets)
            sums[text_indices] += np.add.reduceat(vectors, bounds[text_indices])
            counts[text_indices] += np.add.reduceat(
                (buckets > 0).sum(axis=0), bounds[text_indices]
            )
        return sums / np.maximum(counts, 1)[:, None] @ self.weights, counts

    def _calibrated(self, logits: np.ndarray, n_subwords: np.ndarray) -> np.ndarray:
        length_scale = n_subwords / np.maximum(n_subwords + self.half_evidence, 1)
        return _softmax(logits * self.sharpness * length_scale[:, None])


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, with an equal sample quota for each language.

    Rows with a null language or no letters are ignored, and duplicate texts count once. If there are no usable rows,
    the model has no languages and rejects every text.
    """
    languages, sample = _sample_passages(
        PassthroughColumns(docs, "text", "lang").rows, config
    )
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, len(languages) + 1)
    ).astype(np.float32)
    model = LanguageModel(languages, embeddings, weights, threshold=config.min_score)
    if not languages:
        return model
    passages = sample["passage"].combine_chunks()
    labels = sample["label"].to_numpy()
    is_holdout = sample["held_back"].to_numpy()
    is_holdout = is_holdout & np.isin(labels, labels[~is_holdout])
    train_set, holdout_set = (
        _add_negative_samples(
            _normalize_whitespace(passages.filter(mask)),
            labels[mask],
            len(languages),
            rng,
        )
        for mask in (~is_holdout, is_holdout)
    )
    _run_sgd(model, *train_set, config, rng)
    return model.calibrate(*holdout_set, config)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of the full text), its probability ``score``, and ``rejected``.

    A text is rejected unless its score exceeds the model's threshold. Null texts and texts without letters get ``und``
    with score 0. Ties go to the language that was more frequent in training. Every row is scored independently,
    including long texts and duplicates. Empty input returns no rows, and other columns pass through.
    """
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        _with_prediction(passthrough.rows, model),
        lang_pred="_guess.language",
        score="_guess.score",
        rejected=f"_guess.score <= {model.threshold!r}D",
    )


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the documents that :func:`identify_languages` rejects, leaving the rest unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        _with_prediction(passthrough.rows, model).filter(
            f"_guess.score > {model.threshold!r}D"
        )
    )


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    if not model.languages:
        return docs.selectExpr(
            "*", f"struct('{UNDETERMINED}' AS language, 0D AS score) AS _guess"
        )
    get_model = broadcast_fields(docs.sparkSession, model)

    @arrow_udf("struct<language: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names = pa.array([*get_model().languages, UNDETERMINED])
        is_blank = np.asarray(texts.is_null())
        probabilities = np.concatenate(
            [
                get_model().probabilities(texts[chunk])
                for chunk in iter_chunk_slices(texts)
            ]
        )
        languages = names.take(
            np.where(is_blank, len(names) - 1, probabilities.argmax(axis=1))
        )
        return pa.StructArray.from_arrays(
            [languages, probabilities.max(axis=1) * ~is_blank], ["language", "score"]
        )

    return repartition_small_input(docs).withColumn(
        "_guess", predict(expr(f"IF({_HAS_LETTER}, binary(lower(text)), NULL)"))
    )


def _sample_passages(
    docs: DataFrame, config: TrainingConfig
) -> tuple[tuple[str, ...], pa.Table | None]:
    """Return the languages and a stratified sample of passages of varying length and offset, chosen by text hash."""
    spark = docs.sparkSession
    docs = docs.filter(f"lang IS NOT NULL AND {_HAS_LETTER}")
    docs = docs.selectExpr(
        "string(lang) AS lang", "text", f"xxhash64({config.seed:d}, text) AS draw"
    )
    lang_stats = docs.groupBy("lang").agg(
        approx_count_distinct("draw").alias("n"), F.min("draw")
    )
    lang_stats = (
        lang_stats.orderBy(desc("n"), "lang").limit(config.max_languages).collect()
    )
    if not lang_stats:
        return (), None
    quota = max(config.passages // len(lang_stats), 1)
    plan = [
        (
            lang,
            label,
            max(min_hash, int(min(quota / n, 1) * 2**64) - 2**63 - 1),
            min(math.ceil(quota / n), 256),
        )
        for label, (lang, n, min_hash) in enumerate(lang_stats)
    ]
    sampled = docs.join(
        broadcast(
            create_small_dataframe(
                spark, plan, "lang string, label int, highest long, n int"
            )
        ),
        "lang",
    )
    passage_hashes = "explode(transform(sequence(1, n), i -> xxhash64(draw, i))) AS die"
    sampled = sampled.filter("draw <= highest").selectExpr("*", passage_hashes)
    length = f"int(4 * pow({_MAX_PASSAGE_CHARS // 4}, pmod(die, 1000) / 999))"
    start = f"1 + int(pmod(xxhash64(die), greatest(length(text) - {length}, 0) + 1))"
    passage = f"binary(lower(substr(text, {start}, {length}))) AS passage"
    passages = sampled.selectExpr(
        "label", "die", "pmod(draw, 5) = 0 AS held_back", passage
    ).distinct()
    ranked = passages.selectExpr(
        "*", "row_number() OVER (PARTITION BY label ORDER BY die) AS place"
    )
    sample = ranked.filter(f"place <= {quota}").toArrow()
    return tuple(row.lang for row in lang_stats), sample.sort_by(
        [("die", "ascending"), ("label", "ascending")]
    )


def _add_negative_samples(
    texts: Texts, labels: np.ndarray, label: int, rng: np.random.Generator
) -> tuple[Texts, np.ndarray]:
    """Append Caesar-shifted copies of a subset of the passages as negative samples with the given ``label``.

    The copies keep the word lengths, digits and punctuation of real text, but their subwords match no language.
    """
    copies = texts.take(
        texts.bounds[:-1][::_PASSAGES_PER_NEGATIVE],
        np.diff(texts.bounds)[::_PASSAGES_PER_NEGATIVE],
    )
    lengths = np.diff(copies.bounds)
    shifted = copies.data.copy()
    shifts = np.repeat(rng.integers(1, 26, len(lengths)), lengths)
    for base, size in (ord("a"), 26), (0x80, 64):
        in_range = (copies.data >= base) & (copies.data < base + size)
        shifted[in_range] = (
            base + (copies.data[in_range] + shifts[in_range] - base) % size
        )
    bounds = np.append(texts.bounds, texts.bounds[-1] + copies.bounds[1:])
    return Texts(np.append(texts.data, shifted), bounds), np.append(
        labels, np.full(len(lengths), label)
    )


def _run_sgd(
    model: LanguageModel,
    texts: Texts,
    labels: np.ndarray,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> None:
    """Minimize cross-entropy in place, using shuffled mini-batches of 32 and a learning rate that decays to zero."""
    embeddings = model.embeddings
    weights = model.weights
    empty_block = np.zeros((_MAX_SUBWORD_BYTES - 1, 0), np.uint32)
    buckets = np.hstack(
        [empty_block, *(block for _, block in _hash_subwords(texts, len(embeddings)))]
    ).T
    subwords = buckets[buckets > 0].astype(np.int64)
    bounds = lengths_to_offsets((buckets > 0).sum(axis=1))[texts.bounds]
    nonempty_indices = np.flatnonzero(np.diff(bounds))
    n_epochs = max(config.epochs, _MIN_UPDATES // max(len(nonempty_indices), 1))
    order = np.concatenate([rng.permutation(nonempty_indices) for _ in range(n_epochs)])
    for start in range(0, len(order), 32):
        batch = order[start : start + 32]
        lr = config.learning_rate * (1 - start / len(order))
        counts = bounds[batch + 1] - bounds[batch]
        batch_subwords = subwords[expand_ranges(bounds[batch], counts)]
        means = (
            np.add.reduceat(embeddings[batch_subwords], lengths_to_offsets(counts)[:-1])
            / counts[:, None]
        )
        errors = _softmax(means @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        updates = np.repeat(
            (lr * errors @ weights.T / counts[:, None]).astype(np.float32),
            counts,
            axis=0,
        )
        flat_indices = batch_subwords[:, None] * config.dimensions + np.arange(
            config.dimensions
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        # Each passage updates all the weights but few embeddings, so the weights use a much lower learning rate.
        weights -= lr / 1000 * means.T @ errors


def _normalize_whitespace(texts: pa.Array) -> Texts:
    words = Words.of(texts)
    return Texts(words.data, words.edges[words.bounds])


def _hash_subwords(texts: Texts, n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each block's offset and the hash buckets of the 2- to 4-byte n-grams of its space-padded words.

    A block has one row per n-gram length and one column per byte, with 0 where the n-gram crosses into the next word.
    """
    padded = np.pad(texts.data, (1, _MAX_SUBWORD_BYTES), constant_values=SPACE)
    for start in range(0, len(texts.data), _BLOCK_BYTES):
        size = min(_BLOCK_BYTES, len(texts.data) - start)
        ngrams = padded[start : start + size].astype(np.uint32)
        is_subword = np.ones(size, bool)
        rows = []
        for offset in range(start + 1, start + _MAX_SUBWORD_BYTES):
            ngrams = ngrams << 8 | padded[offset : offset + size]
            rows.append(
                (ngrams * 0x9E3779B1 >> 33 - n_buckets.bit_length()) * is_subword
            )
            is_subword &= padded[offset : offset + size] != SPACE
        yield start, np.array(rows)


def _noisy_label_log_likelihood(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the mean log-likelihood of noisy labels, estimating the noise rates by expectation-maximization.

    A passage inherits its document's label even if it is a quotation or notice in another language. Treating those
    labels as ground truth would flatten all probabilities and cause valid documents to be rejected.
    """
    n_classes = probabilities.shape[1]
    label_given_class = 0.9 * np.eye(n_classes) + 0.1 / n_classes
    for _ in range(10):
        joint = probabilities * label_given_class[labels]
        counts = np.eye(n_classes) + 1e-3
        np.add.at(counts, labels, joint / joint.sum(axis=1, keepdims=True))
        label_given_class = counts / counts.sum(axis=0)
    return np.log(joint.sum(axis=1)).mean()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
