"""Language identification with a byte-level convolutional network trained on the corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskmill.llm.arrays import bounded_batches, enumerate_groups, flatten_to_bytes
from deskmill.llm.byte_network import (
    PADDING_BYTE,
    Classifier,
    Weights,
    filter_span,
    train,
)
from deskmill.sources.storage import HadoopDirectory

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOWS_PER_EXAMPLE = 4
MAX_LANGUAGES = 10_000
BATCH_BYTES = 2 << 20

_MODEL_FILE = "language_model.json"


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and network weights with one output each. `weights` is None if untrained."""

    languages: tuple[str, ...]
    weights: Weights | None

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model for reuse on other corpora. `directory` must not already contain one."""
        arrays = [(array.tolist(), array.dtype.name) for array in self.weights or ()]
        payload = {"languages": self.languages, "weights": arrays}
        HadoopDirectory(spark, directory).write_json(_MODEL_FILE, payload)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> LanguageModel:
        payload = HadoopDirectory(spark, directory).read_json(_MODEL_FILE)
        arrays = [np.array(values, dtype) for values, dtype in payload["weights"]]
        return cls(tuple(payload["languages"]), Weights(*arrays) if arrays else None)


def train_language_model(
    labelled_docs: DataFrame,
    *,
    max_examples: int = 8_000,
    widths: Sequence[int] = (1, 2, 3, 4),
    filters_per_width: int = 16,
    steps: int = 500,
) -> LanguageModel:
    """Train a model on `text` and `lang`, skipping rows with a null language or no letters.

    Training uses a stratified sample of about `max_examples` texts, split equally across languages,
    with four evenly spaced windows per text. At most `4 * max_examples` windows are collected to
    the driver. Sampling is based on a hash of the text, so the same rows produce the same model.
    """
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", "text"
    )
    lang_counts = dict(
        labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can't be a language"
        )
    if not lang_counts:
        return LanguageModel((), None)
    fractions = [
        max_examples / len(lang_counts) / count for count in lang_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(lang_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    sample = labelled_docs.filter(
        F.pmod(F.xxhash64("text"), F.lit(1 << 52)) / (1 << 52) < fraction
    )
    kernel_size = filter_span(widths)

    def sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            windows, row_ids, _ = _sliding_windows(batch["text"], kernel_size)
            _, row_starts, n_windows = np.unique(
                row_ids, return_index=True, return_counts=True
            )
            quantiles = (np.arange(WINDOWS_PER_EXAMPLE) + 0.5) / WINDOWS_PER_EXAMPLE
            indices = np.unique(
                row_starts[:, None] + (n_windows[:, None] * quantiles).astype(int)
            )
            sampled = pa.array(
                [window.tobytes() for window in windows[indices]], pa.binary()
            )
            yield pa.record_batch(
                {"lang": batch["lang"].take(row_ids[indices]), "window": sampled}
            )

    examples = (
        sample.select("lang", _classifiable_text())
        .mapInArrow(sample_windows, "lang string, window binary")
        .distinct()
        .orderBy(F.xxhash64("window"), "lang")
        .limit(max_examples * WINDOWS_PER_EXAMPLE)
        .collect()
    )
    if not examples:
        return LanguageModel((), None)
    languages, labels = np.unique([row.lang for row in examples], return_inverse=True)
    windows = np.stack([np.frombuffer(row.window, np.uint8) for row in examples])
    weights = train(windows, labels, widths, filters_per_width, steps)
    return LanguageModel(tuple(languages.tolist()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language without a shuffle, returning `doc_id`, `lang_pred` and `score`.

    Class probabilities are averaged over overlapping windows covering the whole text, weighted by
    byte count. `score` is the probability of the predicted language. Texts that are null or have no
    letters get `und` with score 0, as do all texts if the model is untrained.
    """
    class_names = pa.array([UNDETERMINED, *model.languages])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = model.weights and Classifier(model.weights)
        for batch in bounded_batches(batches, "text", BATCH_BYTES):
            byte_lengths = pc.binary_length(batch["text"]).to_numpy()
            scores = np.zeros((batch.num_rows, len(class_names)))
            if classifier and byte_lengths.any():
                windows, row_ids, byte_counts = _sliding_windows(
                    batch["text"], len(model.weights.filters)
                )
                weighted_probs = (
                    classifier.probabilities(windows) * byte_counts[:, None]
                )
                scored_rows, row_starts = np.unique(row_ids, return_index=True)
                scores[scored_rows, 1:] = np.add.reduceat(weighted_probs, row_starts)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": class_names.take(scores.argmax(axis=1)),
                    "score": scores.max(axis=1) / np.maximum(scores.sum(axis=1), 1),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), _classifiable_text())
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _classifiable_text() -> Column:
    """Return the text, or an empty string if it is null or has no letters."""
    return (
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).otherwise("").alias("text")
    )


def _sliding_windows(
    texts: pa.Array, kernel_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split lowercased texts into padded byte windows.

    Returns the windows, the row index of each, and each one's byte count excluding overlap and
    padding. Adjacent windows overlap so that a convolution filter sees every sequence of
    `kernel_size` bytes exactly once.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    stride = WINDOW_BYTES - kernel_size + 1
    row_ids, window_indices = enumerate_groups(-(-np.diff(offsets) // stride))
    starts = offsets[row_ids] + window_indices * stride
    remaining = offsets[row_ids + 1] - starts
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    windows[np.arange(WINDOW_BYTES) >= remaining[:, None]] = PADDING_BYTE
    return windows, row_ids, np.minimum(remaining, stride)
