"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but the last
return the ``documents`` columns and drop any others. The first stage filters out text that is null, empty
or has no letters. Duplicate rows are removed, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py <folder of input tables> <new output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmart.llm import recipe
from sparkmart.llm.arrays import limit_arrow_batch_size
from sparkmart.llm.language import UNDETERMINED
from sparkmart.llm.near_duplicates import drop_near_duplicates
from sparkmart.runtime.scratch import Scratch
from sparkmart.runtime.session import build_session
from sparkmart.sources.folder import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5
MIX_TOKEN_FRACTION = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least ``MIN_LANGUAGE_SCORE``."""
    limit_arrow_batch_size(spark)
    is_known_language = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return recipe.with_language(docs).filter(is_known_language).select(DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``."""
    limit_arrow_batch_size(spark)
    scored = recipe.with_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return scored.filter(F.col("predicted") == 0).select(DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample ``MIX_TOKEN_FRACTION`` of the words by target weight, in one epoch to avoid new duplicates."""
    return recipe.mix_corpus(docs, share=MIX_TOKEN_FRACTION, max_epochs=1).select(
        DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and compute a digest of the decoded text to verify the round trip."""
    limit_arrow_batch_size(spark)
    return recipe.tokenize_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to Parquet and deleted once the next is written."""
    (_, first_stage), *remaining_stages = STAGES
    with Scratch() as scratch:
        docs = scratch.spill(
            first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
        )
        for _, stage in remaining_stages:
            docs = scratch.replace(docs, stage(spark, docs, sf_dir))
        return scratch.keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)
