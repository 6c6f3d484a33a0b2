"""Training example sampling and holdout fold assignment for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32

from armslength.functions.randomness import uniform
from armslength.llm.batches import whole_text


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the ``doc_id`` string hashes to ``fold`` by CRC-32. Null IDs are in no fold."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a random sample of up to ``max_examples`` labelled IDs.

    The limit allows the labels to be broadcast, so the texts are never shuffled. Null IDs and
    labels are ignored, and an ID with multiple labels gets the maximum. Each row of ``docs`` with
    a sampled ID becomes one example.
    """
    doc_labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = uniform(0, "example", "doc_id")
    # Prefilter so the single top-k task receives only slightly more rows than the sample size.
    fraction = (1.1 * max_examples + 100) / max(doc_labels.count(), 1)
    sampled = (
        doc_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return examples.select(whole_text().alias("text"), "label")
