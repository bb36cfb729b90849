"""Language identification: predict the language whose compression model encodes a text in the fewest bits.

Spark counts the byte n-grams of all labelled texts. The most frequent ones form a variable-order
context tree per language, and the trees are broadcast to score whole texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from tidyledger.llm.batches import split_batches
from tidyledger.llm.ppm import (
    MAX_ORDER,
    ContextTree,
    extract_longest_ngrams,
    compute_code_lengths,
)
from tidyledger.llm.tables import stored
from tidyledger.operators.frames import aggregate, unique_column_name, with_columns
from tidyledger.storage import scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits_per_byte": "double",
}
_TEXT_BYTES_EXPR = r"if(text RLIKE r'\p{L}', binary(lower(text)), NULL)"
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one immutable context tree per language and contexts of up to `order` bytes."""

    trees: Mapping[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls, docs: DataFrame, order: int = 4, max_grams: int = 2_000_000
    ) -> LanguageModel:
        """Train on the full lowercased `text` of every row with a `lang` and a letter. Rows are not deduplicated.

        `max_grams` caps the model size, at under 32 bytes per n-gram. It is split equally among the
        languages, and each keeps its most frequent n-grams, so long contexts need enough support.
        If there are no valid rows, the model contains no languages.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"The order must lie between 0 and {MAX_ORDER}")
        texts = docs.selectExpr(
            "string(lang) AS lang", f"{_TEXT_BYTES_EXPR} AS text"
        ).where("lang IS NOT NULL")
        longest_ngrams = texts.mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
        )
        length_markers = f"explode(transform(sequence(1, {order + 1}), bytes -> shiftleft(1L, 8 * bytes))) AS mark"
        exploded_ngrams = aggregate(
            longest_ngrams, ["lang", "gram"], n="sum(n)"
        ).selectExpr("*", length_markers)
        counts = aggregate(
            exploded_ngrams, ["lang", "gram & (mark - 1) | mark AS gram"], n="sum(n)"
        )
        with scratch_scope(docs.sparkSession):
            top_ngrams = (
                _select_top_ngrams(stored(counts, "gram-counts"), max_grams)
                .toArrow()
                .sort_by("gram")
            )
        trees = {}
        for language in sorted(top_ngrams["lang"].unique().to_pylist()):
            language_ngrams = top_ngrams.filter(pc.equal(top_ngrams["lang"], language))
            trees[language] = ContextTree.of_counts(
                language_ngrams["gram"].to_numpy(), language_ngrams["n"].to_numpy()
            )
        return cls(trees, order)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `bits_per_byte` to every row of `docs`, based only on its full `text`.

        `score` is the posterior probability of the predicted language under a uniform prior, and
        `bits_per_byte` is its code length. Ties go to the language that sorts first. If the text is
        null or has no letters, or the model has no languages, the result is `und`, score 0 and null
        bits. Existing columns with these names are overwritten, and empty input gives empty output.
        """
        prediction_column = unique_column_name("_prediction", docs)
        predictions = docs.withColumn(
            prediction_column, self._prediction(docs.sparkSession)
        )
        return with_columns(
            predictions,
            **{name: f"{prediction_column}.{name}" for name in _PREDICTION_FIELDS},
        ).drop(prediction_column)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.65, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Filter `docs` to the rows confidently identified as a known language, leaving the columns unchanged.

        The score is only relative to the known languages, so text in another script is detected by its
        code length. By default, a row is dropped if even the best tree needs more bits than the raw bytes.
        """
        prediction_column = unique_column_name("_prediction", docs)
        is_confident = f"{prediction_column}.score >= {min_score} AND {prediction_column}.bits_per_byte <= {max_bits_per_byte}"
        return (
            docs.withColumn(prediction_column, self._prediction(docs.sparkSession))
            .where(is_confident)
            .drop(prediction_column)
        )

    def _prediction(self, spark: SparkSession) -> Column:
        broadcast_trees = spark.sparkContext.broadcast(
            {name: tuple(tree) for name, tree in self.trees.items()}
        )
        order = self.order

        def predict_batch(texts: pa.Array) -> pa.Array:
            trees = {
                name: ContextTree(*arrays)
                for name, arrays in broadcast_trees.value.items()
            }
            chunks = split_batches(
                [pa.record_batch({"text": texts})], "text", _BATCH_BYTES
            )
            return pa.concat_arrays(
                [_predict_texts(trees, order, chunk["text"]) for chunk in chunks]
            )

        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _PREDICTION_FIELDS.items()
        )
        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter on its result.
        return arrow_udf(predict_batch, schema).asNondeterministic()(
            expr(_TEXT_BYTES_EXPR)
        )


def _predict_texts(
    trees: Mapping[str, ContextTree], order: int, texts: pa.BinaryArray
) -> pa.StructArray:
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    bits_per_byte = np.full(len(texts), np.nan)
    valid_texts = texts.drop_null()
    valid_mask = texts.is_valid().to_numpy(zero_copy_only=False)
    if trees and len(valid_texts):
        bits = compute_code_lengths(valid_texts, trees.values(), order)
        min_bits = bits.min(axis=1)
        languages[valid_mask] = np.array(list(trees), object)[bits.argmin(axis=1)]
        scores[valid_mask] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[valid_mask] = min_bits / pc.binary_length(valid_texts).to_numpy()
    columns = [
        pa.array(languages, pa.string()),
        pa.array(scores),
        pa.array(bits_per_byte, from_pandas=True),
    ]
    return pa.StructArray.from_arrays(columns, list(_PREDICTION_FIELDS))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(
        (batch.drop_null() for batch in batches), "text", _BATCH_BYTES
    ):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            ngrams, counts = (
                pa.array(extract_longest_ngrams(texts, order)).value_counts().flatten()
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _select_top_ngrams(counts: DataFrame, max_grams: int) -> DataFrame:
    """Return at most `max_grams` n-grams, using one count threshold per language.

    The suffixes of a retained n-gram are at least as frequent, so they are retained too.
    """
    num_languages = counts.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {num_languages} different values, too many to be languages"
        )
    histogram = aggregate(
        counts,
        ["lang", "floor(8 * log2(n)) AS band"],
        grams="count(*)",
        fewest="min(n)",
    )
    histogram = with_columns(
        histogram, reached="sum(grams) OVER (PARTITION BY lang ORDER BY band DESC)"
    )
    thresholds = aggregate(
        histogram.where(f"reached * {num_languages} <= {max_grams}"),
        ["lang"],
        fewest="min(fewest)",
    )
    return (
        counts.join(thresholds.hint("broadcast"), "lang")
        .where("n >= fewest")
        .drop("fewest")
    )
