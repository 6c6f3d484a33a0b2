"""Table readers, production settings and models for a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from armslength.llm.examples import in_fold
from armslength.llm.mixing import DomainClassifier, fit_domain_classifier
from armslength.sources.tables import table_path

NUM_SHARDS = 40
LABEL_FOLDS = 5
PIECE_VOCABULARY = "piece_bpe_32k.model"
FERTILITY_VOCABULARIES = (PIECE_VOCABULARY, "byte_bpe_multi_50k.tiktoken")


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the classifier training labels, excluding fold 0, which is held out for testing."""
    return read(spark, data_dir, "labels").filter(~in_fold(LABEL_FOLDS, 0))


def train_domain_classifier(docs: DataFrame, data_dir: str) -> DomainClassifier:
    """Train a language classifier on the ``lang`` of the documents in the ``labels`` table.

    Language is used as the domain because it can be inferred from the text, which is not always
    true of ``source``.
    """
    labelled_ids = read(docs.sparkSession, data_dir, "labels").select("doc_id")
    domains = (
        docs.select("doc_id", "lang").distinct().join(labelled_ids.distinct(), "doc_id")
    )
    return fit_domain_classifier(docs, domains, "lang")
