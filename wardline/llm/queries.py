"""Corpus operators with production settings, applied to the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality)
and ``embeddings`` (vec_id, embedding). Vocabulary files are read from ``$TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.grid_join import cluster_embeddings
from wardline.llm.language_model import fit_language_model
from wardline.llm.mixing import SourceMixture, cyclic_weights, word_count
from wardline.llm.packing import pack_documents
from wardline.llm.pii import default_tagger
from wardline.llm.pii_patterns import PATTERN_KINDS
from wardline.llm.pretokens import tokenizer_path
from wardline.llm.quality_model import fit_quality_model
from wardline.llm.quality_rules import MIN_WORDS, calibrate_cascade
from wardline.llm.sharding import assign_shards, write_shards
from wardline.llm.simhash import cluster_near_duplicates
from wardline.llm.token_counts import count_tokens
from wardline.runtime import materialize, new_run_dir
from wardline.sources.tables import read_table, read_text_table

PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3


def hmm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus."""
    docs = read_text_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out(10)))
    return model.score(docs).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster representative."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shards to the shared directory and return each document's shard."""
    sharded_df = assign_shards(read_table(spark, data_dir, "documents"))
    written_df = write_shards(sharded_df, new_run_dir(spark, "shards"))
    return written_df.select("doc_id", "n_bytes", "shard", "local_depth")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = read_text_table(spark, data_dir, "documents")
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, a short-or-repetitive flag and the filter result."""
    docs = read_text_table(spark, data_dir, "documents")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    evaluated_df = calibrate_cascade(docs).judge(docs, measures=metric_cols)
    return evaluated_df.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, training on 80% of the labels.

    The only metadata feature is the log2 length bucket, to avoid favouring any language or source.
    """
    docs = read_text_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out(5))
    length_bucket = F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))
    model = fit_quality_model(docs, train_labels, metadata=[length_bucket])
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", is_held_out(5).alias("held_out"), "score", predicted
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 1, 2, 3."""
    docs = read_text_table(spark, data_dir, "documents")
    word_counts = materialize(
        docs.select("doc_id", "source", word_count("text").alias("words"))
    )
    decisions = SourceMixture(
        word_counts, cyclic_weights(word_counts), size=F.col("words")
    ).decisions()
    return decisions.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the pattern matches."""
    tagged_df = default_tagger(spark).find(
        read_text_table(spark, data_dir, "documents")
    )

    def serialize_spans(spans_col: str) -> Column:
        entries = F.transform(
            spans_col, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda span: span.kind == kind)).cast(
            "long"
        )

    return tagged_df.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(serialize_spans("pattern_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_text_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_text_table(spark, data_dir, "documents")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts_df = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return F.zeroifnull(F.crc32(F.col("doc_id").cast("string"))) % n_folds == 0
