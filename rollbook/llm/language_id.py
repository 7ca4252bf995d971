"""Language identification with an output-code classifier trained on a labelled sample."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, lit, row_number, xxhash64

from rollbook.llm.arrays import to_list_array
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.output_codes import OutputCodeClassifier, extract_ngram_features
from rollbook.llm.tasks import Columns, map_slices
from rollbook.operators.relations import join_summary

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 1 << 18


def fit(
    docs: DataFrame, per_language: int = 500, sample_size: int = 4000, seed: int = 0
) -> OutputCodeClassifier:
    """Train a classifier on the full ``text`` of a sample of documents with a non-null ``lang``.

    Documents are sampled round-robin across languages in id hash order, up to ``per_language`` for
    each language and ``sample_size`` in total. The sample does not depend on partitioning.
    """
    labelled_df = prepare_texts(docs, "lang").filter("lang IS NOT NULL")
    sampled_ids = _sample_by_language(
        labelled_df.select("doc_id", "lang"), per_language, sample_size, seed
    )
    sample_df = labelled_df.join(broadcast(sampled_ids), "doc_id", "left_semi")
    schema = "doc_id long, lang string, ids array<int>, shares array<float>"
    table = map_slices(
        sample_df, _build_training_examples, schema, _SLICE_BYTES
    ).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    languages, labels = np.unique(table["lang"].to_numpy()[order], return_inverse=True)
    examples = [
        [table[name][i].values.to_numpy() for name in ("ids", "shares")] for i in order
    ]
    return OutputCodeClassifier(languages.tolist(), labels, examples, seed)


def identify_languages(
    docs: DataFrame, classifier: OutputCodeClassifier, min_lead: float = 0.2
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, ambiguous`` for each document, using only its full text.

    ``score`` is the probability (0 to 1) of the nearest codeword, with ties broken alphabetically
    by language. A prediction is ambiguous if its margin over the runner-up is below ``min_lead``.
    Texts that are null or contain no letters are labelled ``und``, scored 0 and marked ambiguous.
    The same applies to every text if the classifier has no trained languages.
    """
    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    classify = partial(_classify, classifier, min_lead)
    return map_slices(prepare_texts(docs), classify, schema, _SLICE_BYTES)


def _sample_by_language(
    labels: DataFrame, per_language: int, sample_size: int, seed: int
) -> DataFrame:
    """Return a sample of document ids, stratified by language.

    Each language is first downsampled to about twice its quota, so that no single task has to rank
    all of a language's documents.
    """
    uniform_hash = (xxhash64("doc_id", lit(seed)) / 2.0**64 + 0.5).alias("draw")
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
        .alias("turn")
    )
    return (
        join_summary(
            labels.select("*", uniform_hash), labels.groupBy("lang").count(), ["lang"]
        )
        .filter(col("draw") * col("count") <= 2 * per_language + 30)
        .select("doc_id", rank)
        .filter(col("turn") <= per_language)
        .orderBy("turn", "doc_id")
        .limit(sample_size)
    )


def _build_training_examples(batch: pa.RecordBatch) -> Columns:
    feature_ids, values, offsets = extract_ngram_features(batch["text"])
    return (
        batch["doc_id"],
        batch["lang"],
        to_list_array(feature_ids, offsets),
        to_list_array(values, offsets),
    )


def _classify(
    classifier: OutputCodeClassifier, min_lead: float, batch: pa.RecordBatch
) -> Columns:
    # Column 0 is UNDETERMINED, so argmax selects it exactly when every language has probability 0.
    probabilities = np.zeros((len(batch), len(classifier.languages) + 2))
    if classifier.languages:
        has_letters = pc.match_substring_regex(batch["text"], _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        decoded = classifier.decode(
            classifier.margins(extract_ngram_features(batch["text"]))
        )
        probabilities[:, 1:-1] = decoded * has_letters[:, None]
    predictions = pa.array([UNDETERMINED, *classifier.languages]).take(
        probabilities.argmax(axis=1)
    )
    second_score, top_score = np.sort(probabilities, axis=1)[:, -2:].T
    return (
        batch["doc_id"],
        predictions,
        top_score,
        (top_score == 0) | (top_score - second_score < min_lead),
    )
