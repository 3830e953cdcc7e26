"""Save and load trained corpus models so that later jobs can apply them without retraining."""

import io
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, SparkSession

from wardline.llm.hidden_markov import HiddenMarkovModel
from wardline.llm.language_model import LanguageModel, Lexicon
from wardline.llm.pii import PiiTagger
from wardline.llm.quality_model import QualityModel
from wardline.llm.workers import binary_array_from_buffers, get_raw_buffers
from wardline.runtime import create_local_df
from wardline.sources.tables import read_parquet


def save_weights(
    spark: SparkSession, model: PiiTagger | QualityModel, folder: str
) -> None:
    """Save the weights of a PII tagger or quality model to a new ``folder``."""
    _save_arrays(spark, folder, weights=model.weights)


def load_tagger(spark: SparkSession, folder: str) -> PiiTagger:
    return PiiTagger(_load_arrays(spark, folder)["weights"])


def load_quality_model(
    spark: SparkSession,
    folder: str,
    text_col: str = "text",
    metadata: Sequence[Column] = (),
) -> QualityModel:
    """Load a saved quality model. ``metadata`` must match the columns used in training."""
    return QualityModel(_load_arrays(spark, folder)["weights"], text_col, metadata)


def save_language_model(model: LanguageModel, folder: str) -> None:
    """Save a language model to a new ``folder``. The vocabulary is written by the executors."""
    model.vocabulary.write.parquet(f"{folder}/vocabulary")
    data, offsets = get_raw_buffers(model.lexicon.tokens)
    _save_arrays(
        model.vocabulary.sparkSession,
        folder,
        **vars(model.chain),
        content=data,
        bounds=offsets,
        counts=model.lexicon.counts,
        masses=model.lexicon.masses,
        sizes=np.array([model.lexicon.own, model.train_tokens, model.distinct_tokens]),
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    arrays = _load_arrays(spark, folder)
    n_dedicated, *totals = arrays["sizes"].tolist()
    tokens = binary_array_from_buffers(arrays["content"], arrays["bounds"])
    return LanguageModel(
        HiddenMarkovModel(arrays["start"], arrays["transition"], arrays["emission"]),
        Lexicon(tokens, arrays["counts"], n_dedicated, arrays["masses"]),
        read_parquet(spark, f"{folder}/vocabulary"),
        *totals,
    )


def _save_arrays(spark: SparkSession, folder: str, **arrays: np.ndarray) -> None:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    create_local_df(spark, [[buffer.getvalue()]], "npz binary").write.parquet(
        f"{folder}/arrays"
    )


def _load_arrays(spark: SparkSession, folder: str) -> dict[str, np.ndarray]:
    return dict(
        np.load(io.BytesIO(read_parquet(spark, f"{folder}/arrays").first().npz))
    )
