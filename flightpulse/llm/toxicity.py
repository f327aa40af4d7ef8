"""Score documents for toxicity with a bag-of-subwords classifier (``subwords``)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightpulse.llm.frames import stored, sanitised_text, with_text_results
from flightpulse.llm.subwords import SubwordModel, fit

TOXICITY_THRESHOLD = 0.3

# Size limits for the training sample, split evenly between the two classes.
MAX_SAMPLE_DOCUMENTS = 10_000
MAX_SAMPLE_BYTES = 32 * 2**20


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = MAX_SAMPLE_DOCUMENTS,
    sample_bytes: int = MAX_SAMPLE_BYTES,
) -> SubwordModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The training sample is limited to ``sample_documents`` distinct, untruncated texts and
    ``sample_bytes`` in total. Texts are sampled by hash, so training is deterministic, and are
    reweighted to match the true class distribution. Null texts and other label values are ignored,
    and a text with conflicting labels is treated as toxic. With no usable labels, the model
    predicts non-toxic for every text.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", sanitised_text().alias("text"), F.xxhash64("text").alias("draw")
    )
    valid_labels = labels.select("doc_id", F.col("toxic").cast("long")).where(
        F.col("toxic").isin(0, 1)
    )
    labelled_hashes = stored(
        texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .where(F.col("bytes") <= sample_bytes // 2)
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("draw")
        .agg(F.max("toxic").alias("toxic"), F.max("bytes").alias("bytes")),
        "labelled-texts",
    )
    sampled_hashes = pa.concat_tables(
        _sample_class(
            labelled_hashes.where(F.col("toxic") == label),
            sample_documents // 2,
            sample_bytes // 2,
        )
        for label in (0, 1)
    )
    if not len(sampled_hashes):
        return fit(pa.chunked_array([[""]]), np.zeros(1, np.int64), np.ones(1))
    sample = (
        texts.drop("doc_id")
        .join(F.broadcast(docs.sparkSession.createDataFrame(sampled_hashes)), "draw")
        .distinct()
        .orderBy("draw")
        .toArrow()
    )
    labels, sample_weights = (
        sample[name].to_numpy() for name in ("toxic", "importance")
    )
    return fit(sample["text"], labels, sample_weights)


def _sample_class(class_df: DataFrame, max_documents: int, max_bytes: int) -> pa.Table:
    """Sample one class in hash order up to the limits, weighted by the inverse sampling rate."""
    candidates = class_df.orderBy("draw").limit(max_documents).toArrow()
    sample = candidates.filter(np.cumsum(candidates["bytes"].to_numpy()) <= max_bytes)
    sample_weights = np.full(len(sample), class_df.count() / max(len(sample), 1))
    return sample.append_column("importance", pa.array(sample_weights))


def score(
    docs: DataFrame, model: SubwordModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``, else 0).

    The only input is the full, untruncated text, lowercased and without ASCII punctuation. Null
    and empty texts get the same score as a text with no predictive words. Duplicate rows are scored
    independently, and empty input returns no rows. Other columns, including nulls, pass through
    unchanged unless an output column has the same name.
    """

    def score_batch(texts: pa.Array) -> tuple:
        probabilities = model.probabilities(texts)
        return probabilities, (probabilities >= threshold).astype(np.int32)

    return with_text_results(docs, "score double, predicted int", score_batch)
