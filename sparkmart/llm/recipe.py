"""Production corpus configuration: the holdout split and the target mixture weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.bpe import encode_and_decode, load_tokenizer
from sparkmart.llm.language import identify_languages, train_language_model
from sparkmart.llm.mixing import MixLevel, mix_sources
from sparkmart.llm.samples import balanced_sample
from sparkmart.llm.text_measures import n_words
from sparkmart.llm.toxicity import score_toxicity, train_toxicity_model
from sparkmart.runtime.scratch import Scratch

# Sources by domain. Unlisted sources are grouped under a separate, null domain.
DOMAINS = {
    "web": ("src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "news": 0.2, "books": 0.2, "science": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
UNLISTED_WEIGHT = 0.05


def held_out() -> Column:
    """Return a condition selecting the 25% of documents held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def domain() -> Column:
    entries = [
        F.lit(item)
        for name, sources in DOMAINS.items()
        for source in sources
        for item in (source, name)
    ]
    return F.create_map(entries)[F.col("source")]


def with_language(docs: DataFrame) -> DataFrame:
    """Add ``lang_pred`` and ``score`` using a model fitted on the training split."""
    return identify_languages(docs, train_language_model(docs.filter(~held_out())))


def with_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted`` using a model fitted on the training split's labels."""
    with Scratch() as scratch:
        model = train_toxicity_model(
            sample_labelled_texts(docs, labels.filter(~held_out()), scratch)
        )
    return score_toxicity(docs, model)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, scratch: Scratch, max_documents: int = 100_000
) -> DataFrame:
    """Return ``text`` and ``toxic`` for up to ``max_documents`` labelled documents, class-balanced where possible.

    Sampling is done on ids, and the size limit makes them safe to broadcast, so text is never shuffled
    regardless of the number of labels. A document with multiple labels is toxic if any label is toxic.
    Null labels and labels with no matching document are ignored.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("label")
    )
    matched_labels = scratch.spill(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = scratch.spill(
        balanced_sample(matched_labels, max_documents, seed=0, item="doc_id")
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return labelled.select("text", F.col("label").alias("toxic"))


def mix_corpus(docs: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Sample ``share`` of the corpus by word count, weighted by domain, then by language, then uniformly by source."""
    levels = [
        MixLevel(domain(), DOMAIN_WEIGHTS, UNLISTED_WEIGHT),
        MixLevel("lang", LANGUAGE_WEIGHTS, UNLISTED_WEIGHT),
        MixLevel("source"),
    ]
    return mix_sources(
        docs, levels, n_words(F.col("text")), share=share, max_epochs=max_epochs
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, token count, and SHA-256 digests of the ids and decoded bytes."""
    return encode_and_decode(docs, load_tokenizer(docs.sparkSession)).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
