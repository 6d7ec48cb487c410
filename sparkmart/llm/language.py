"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.functions.columns import quoted
from sparkmart.llm.arrays import run_offsets, sliced_udf, make_struct_array
from sparkmart.llm.byte_network import ByteNetwork, ByteWindows, train_network
from sparkmart.llm.samples import balanced_sample, lot

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


class LanguageModel(NamedTuple):
    """A language classifier. Without training examples, ``languages`` is empty and ``network`` is None."""

    languages: list[str]
    network: ByteNetwork | None
    window_bytes: int
    overlap: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language from the length-weighted mean of its window probabilities."""
        if self.network is None:
            return make_struct_array(
                language=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
            )
        windows = ByteWindows.of(texts, self.window_bytes, self.overlap)
        weighted_probs = (
            self.network.probabilities(windows.data)
            * np.maximum(windows.lengths, 1)[:, None]
        )
        totals = np.add.reduceat(weighted_probs, run_offsets(windows.texts)[:-1])
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        return make_struct_array(
            language=pc.if_else(
                has_letter,
                pa.array(self.languages).take(totals.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(has_letter, totals.max(axis=1) / totals.sum(axis=1), 0.0),
        )


def train_language_model(
    docs: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "lang",
    max_examples: int = 12_000,
    example_bytes: int = 512,
    window_bytes: int = 64,
    widths: Sequence[int] = (2, 3, 5),
    filters: int = 16,
    steps: int = 800,
    seed: int = 0,
) -> LanguageModel:
    """Train on a language-balanced sample of at most ``max_examples`` excerpts of ``example_bytes`` bytes.

    One excerpt is taken from each document at a random offset. Rows with no label or no letters are skipped,
    and duplicates count once. The model is deterministic and independent of row order.
    """
    if window_bytes < max(widths):
        raise ValueError("a window must hold the widest filter")
    text = F.col(quoted(text_column))
    start = lot(seed + 1, text) * F.greatest(
        F.octet_length(text) - example_bytes + 1, F.lit(1)
    )
    excerpt = F.when(
        text.rlike(_LETTER_PATTERN),
        F.substring(text.cast("binary"), start.cast("int") + 1, example_bytes),
    )
    examples = docs.select(F.col(quoted(label_column)).cast("string"), excerpt).toDF(
        "label", "text"
    )
    sample = balanced_sample(examples, max_examples, seed).toArrow()
    overlap = max(widths) - 1
    if not sample.num_rows:
        return LanguageModel([], None, window_bytes, overlap)
    languages, class_ids = np.unique(sample["label"].to_numpy(), return_inverse=True)
    windows = ByteWindows.of(sample["text"].combine_chunks(), window_bytes, overlap)
    network = train_network(
        windows, class_ids[windows.texts], widths, filters, steps, seed
    )
    return LanguageModel(languages.tolist(), network, window_bytes, overlap)


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, computed over the full text without a shuffle.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model is empty. Ties are
    broken alphabetically. Duplicate rows get identical predictions, and empty input produces empty output.
    """
    prediction = sliced_udf(model.predict, "language string, score double")(
        quoted(text_column)
    )
    return docs.withColumns(
        {"lang_pred": prediction["language"], "score": prediction["score"]}
    )
