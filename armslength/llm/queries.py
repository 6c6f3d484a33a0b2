"""Queries that run each operator with production settings on the full tables of a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
)

from armslength.llm import corpus
from armslength.llm.decontamination import find_contamination
from armslength.llm.examples import in_fold
from armslength.llm.fertility import apply_bands, fit_bands, profile_texts
from armslength.llm.likelihood import score_likelihood
from armslength.llm.mixing import sample_copy_counts, fit_mixture
from armslength.llm.quality import MIN_SCORE, fit_quality_model
from armslength.llm.sharding import assign_shards, write_shards
from armslength.llm.simhash import find_near_duplicate_groups
from armslength.llm.surrogates import replace_personal_data
from armslength.llm.toxicity import MIN_TOXIC_SCORE, fit_toxicity_model
from armslength.llm.vocabularies import load_vocabulary
from armslength.llm.warc import build_page_index, read_warc, write_warc
from armslength.sources.storage import materialize, temporary_folder

SURROGATE_KEY_SETTING = "spark.armslength.surrogate.secret"

_RECORD_OVERHEAD_BYTES = 16

# Compress to save disk space: two shuffles of the same texts are on disk while shards are written.
_SHARD_COMPRESSION = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "6",
}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of high quality and whether it would be kept."""
    docs = corpus.read(spark, data_dir, "documents")
    model = fit_quality_model(docs, corpus.load_training_labels(spark, data_dir))
    return _with_predictions(docs, model.score(), MIN_SCORE)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(corpus.read(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, tokenizer checks, filter decision and rejection reasons."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    vocabularies = [load_vocabulary(name) for name in corpus.FERTILITY_VOCABULARIES]
    profiles = materialize(profile_texts(docs, vocabularies).drop("text"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_bands(profiles, fit_bands(profiles)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        array_join("out_of_band", ", ").alias("out_of_band"),
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count under square-root language weighting.

    Also returns its most likely ``domain`` and that domain's target and expected token counts.
    """
    docs = corpus.read(spark, data_dir, "documents")
    mixture = fit_mixture(docs, corpus.train_domain_classifier(docs, data_dir))
    top_domain_index = expr("int(array_position(posterior, array_max(posterior))) - 1")
    return sample_copy_counts(docs.select("doc_id", "source", "text"), mixture).select(
        "doc_id",
        "source",
        "n_tokens",
        "rate",
        "copies",
        lit(list(mixture.target))[top_domain_index].alias("domain"),
        array_max("posterior").alias("membership"),
        lit(list(mixture.target.values()))[top_domain_index].alias("target_tokens"),
        lit(list(mixture.expected.values()))[top_domain_index].alias("expected_tokens"),
    )


def lattice_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the subword lattice and word-level models."""
    docs = corpus.read(spark, data_dir, "documents")
    return score_likelihood(
        docs, load_vocabulary(corpus.PIECE_VOCABULARY), held_out=in_fold(7, 2)
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count.

    The key is read from ``SURROGATE_KEY_SETTING``. The default is public, so use it only in tests.
    """
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, spark.conf.get(SURROGATE_KEY_SETTING, "trial"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, ignoring which identity group it mentions."""
    docs = corpus.read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, corpus.load_training_labels(spark, data_dir))
    return _with_predictions(docs, model.score(), MIN_TOXIC_SCORE)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read back and index them."""
    folder = temporary_folder(spark, "archives")
    write_warc(corpus.read(spark, data_dir, "pages"), folder)
    return build_page_index(read_warc(spark, folder)).drop("url", "file", "offset")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap: matched word count, matched items and spans."""
    docs = corpus.read(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(
        docs, corpus.read(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "array_join(transform(spans, span -> span.start || '-' || span.end), ',') AS spans",
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to uniformly shuffled shards of equal row counts and read them back.

    Each document's size and checksum are computed from the text stored in its shard.
    """
    folder = temporary_folder(spark, "shards")
    sharded = assign_shards(
        corpus.read(spark, data_dir, "documents"), corpus.NUM_SHARDS
    )
    write_shards(sharded, folder, **_SHARD_COMPRESSION)
    stored = spark.read.schema(sharded.schema).parquet(folder)
    text_bytes = coalesce(col("text").cast("binary"), lit(b""))
    size = length(text_bytes).cast("long") + _RECORD_OVERHEAD_BYTES
    return stored.select(
        "doc_id",
        size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    held_out = in_fold(corpus.LABEL_FOLDS, 0).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
