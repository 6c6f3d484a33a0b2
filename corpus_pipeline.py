"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes a Spark session, the previous stage's output, and the directory of the corpus
tables. All but the last return a subset of their input rows unchanged, including extra columns.
Null text is treated as an empty string, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from armslength.llm import corpus
from armslength.llm.decontamination import drop_contaminated
from armslength.llm.mixing import fit_mixture, resample
from armslength.llm.quality import drop_low_quality, fit_quality_model
from armslength.llm.sharding import assign_shards, write_shards
from armslength.llm.simhash import drop_near_duplicates
from armslength.session import build_session
from armslength.sources.storage import temporary_folder, temporary_steps


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on ``labels``. Without labels, keep all rows."""
    return drop_low_quality(
        docs, fit_quality_model(docs, corpus.load_training_labels(spark, sf_dir))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per cluster with the smallest ``doc_id``."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which ``benchmark`` matches cover at least 5% of the words."""
    return drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large languages so token shares are proportional to the square root of size.

    Sampling rates are capped at 1 to avoid reintroducing duplicates.
    """
    return resample(
        docs,
        fit_mixture(docs, corpus.train_domain_classifier(docs, sf_dir), max_rate=1.0),
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle uniformly into shards with equal row counts, adding ``shard`` and ``slot``."""
    return assign_shards(docs, corpus.NUM_SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("source_mixing", mix_domains),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = corpus.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = temporary_folder(spark, name)
        with temporary_steps():
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a corpus folder, and write one Parquet folder per shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(SparkSession.getActiveSession() or build_session(), args.corpus),
        args.output,
    )


if __name__ == "__main__":
    main()
