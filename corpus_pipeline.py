"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the Spark session, the previous stage's output, and
the input table directory. Every stage except the last preserves its input columns.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.mixing import SourceMixture, cyclic_weights
from wardline.llm.packing import pack_documents
from wardline.llm.pii import default_tagger
from wardline.llm.pretokens import tokenizer_path
from wardline.llm.quality_rules import calibrate_cascade
from wardline.llm.queries import PACKING_TOKENIZER
from wardline.llm.simhash import drop_near_duplicates
from wardline.runtime import new_run_dir, spread
from wardline.session import build_session
from wardline.sources.tables import read_table, write_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including those with null or empty text."""
    return calibrate_cascade(docs).filter(spread(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the one with the smallest ID."""
    return drop_near_duplicates(spread(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping all rows and updating ``n_chars`` for changed text."""
    return default_tagger(spark).redact(spread(docs), length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each document 0 to 3 times.

    Weights cycle through 1, 2 and 3 across the sources, with the null source ordered last.
    """
    return SourceMixture(spread(docs), cyclic_weights(docs)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, including repeated rows, into training sequences.

    Return one row per document chunk with its position, token IDs and checksum.
    """
    chunks = pack_documents(spread(docs), tokenizer_path(PACKING_TOKENIZER))
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table and return the final stage's output.

    Each stage's output is written as Parquet to ``<out_dir>/<stage>``. ``out_dir`` defaults to a
    new directory under ``spark.checkpoint.dir``.
    """
    run_dir = out_dir or new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder for the result of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.out)
