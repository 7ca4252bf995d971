"""Redaction of personal data and the terms that disclose it (based on Sánchez and Batet, 2016).

A protected entity ``c`` has an information content of ``-log2 p(c)`` bits, and a term ``t``
discloses their pointwise mutual information. The difference, ``-log2 p(c | t)``, is the remaining
uncertainty about the entity given the term. It is estimated over the whole corpus from the fraction
of documents containing the term that also mention the entity anywhere. A term that leaves too
little uncertainty is generalised to its longest prefix that is safe by the same estimate, or
redacted if no prefix is safe.

Terms are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import hashlib
import re
import string
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    max_by,
    size,
    when,
    xxhash64,
)

from rollbook.llm.arrays import to_list_array, offsets_to_row_indices, find_run_offsets
from rollbook.llm.corpus import prepare_texts
from rollbook.llm.identifiers import IdentifierDetector, Span
from rollbook.llm.tasks import (
    ROW_BITS,
    Batches,
    Columns,
    map_partitions,
    map_slices,
    slice_batches,
)
from rollbook.llm.words import ALPHANUMERIC_LOWERCASE, Words
from rollbook.operators.relations import join_summary
from rollbook.operators.sieve import prefiltered_join, split_by_candidate_keys
from rollbook.storage.scratch import Scratch, materialize_for_session

_TERM_PATTERN = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_REDACTION_PLACEHOLDER = "[REMOVED]"

# Maximum number of terms whose document frequencies are sent to tasks. Only affects shuffle size.
_COMMON_TERMS = 1 << 19


@dataclass(frozen=True)
class SanitisationPolicy:
    """Protected names and limits on how much a term may disclose about an entity.

    A term is risky if it leaves less than ``min_doubt`` bits of uncertainty about any entity; one
    bit is a 50% probability. Risky terms are replaced in every document that mentions an entity.
    In other documents they are replaced only if they occur in at least ``min_contexts`` distinct
    contexts in their entity's documents, since duplicates of one passage say nothing about a
    term's use elsewhere. A term's context is the ``reach`` terms on each side of it, regardless
    of the distance to the mention.
    """

    protected_names: tuple[str, ...] = ()
    min_doubt: float = 1.0
    reach: int = 5
    min_contexts: int = 3
    prefix_lengths: tuple[int, ...] = (3,)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text``, and the replaced ``spans`` of the original text.

    Spans have ``kind, start, end``, with end-exclusive code point offsets, and are ordered by start
    and then kind: ``email``, ``ip``, ``card``, ``phone``, ``name`` and, for risky terms, ``term``.
    Mentions become placeholders such as ``[EMAIL]``; overlapping mentions are merged under the
    first one's placeholder. A null text becomes an empty string with no spans.
    """
    texts = prepare_texts(docs)
    finder = IdentifierDetector(policy.protected_names)
    with Scratch(docs.sparkSession) as scratch:
        mentions = scratch.keep(_extract_mentions(texts, finder))
        risky_terms = scratch.keep(
            _find_risky_terms(texts, mentions, finder, policy, scratch)
        )
        risky_postings = prefiltered_join(
            _postings(texts, ()), risky_terms, ["term"]
        ).select(
            explode("doc_ids").alias("doc_id"), "term", "replacement", "established"
        )
        docs_with_mentions = mentions.selectExpr(
            "doc_id", "true AS mentions_entity"
        ).distinct()
        replacements = materialize_for_session(
            risky_postings.join(docs_with_mentions, "doc_id", "left")
            .filter("established OR mentions_entity")
            .groupBy("doc_id")
            .agg(collect_list(array("term", "replacement")).alias("replacements"))
        )
    texts_with_replacements = prefiltered_join(texts, replacements, ["doc_id"], "left")
    schema = "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
    return map_slices(texts_with_replacements, partial(_redact_batch, finder), schema)


def _extract_mentions(texts: DataFrame, finder: IdentifierDetector) -> DataFrame:
    """Return one row per document and distinct ``entity`` it mentions."""

    def extract_entities(batch: pa.RecordBatch) -> Columns:
        doc_ids, entities = [], []
        candidates = batch.filter(
            pc.match_substring_regex(batch["text"], finder.telltale)
        )
        for row in candidates.to_pylist():
            doc_entities = {
                f"{mention.kind}:{mention.value}"
                for mention in finder.mentions(row["text"])
            }
            doc_ids += [row["doc_id"]] * len(doc_entities)
            entities += sorted(doc_entities)
        return doc_ids, entities

    mentions = map_slices(texts, extract_entities, "doc_id long, entity string")
    return mentions.withColumn("entity", xxhash64("entity"))


def _select_representative_entities(mentions: DataFrame) -> DataFrame:
    """Return the mentions of one entity per distinct document set, with its ``documents`` count.

    Entities that occur in exactly the same documents are disclosed by the same terms, so one
    representative is enough. This avoids cross joining a long address list with all of its terms.
    """
    representatives = (
        mentions.groupBy("entity")
        .agg(expr("count(*) AS documents"), expr("bit_xor(xxhash64(doc_id)) AS which"))
        .groupBy("documents", "which")
        .agg(F.min("entity").alias("entity"))
    )
    return mentions.join(representatives, "entity")


def _uses(
    finder: IdentifierDetector,
    policy: SanitisationPolicy,
    common: dict[str, int],
    batch: pa.RecordBatch,
) -> Columns:
    """Extract each document's terms and prefixes outside mentions, with their context hashes.

    Terms are skipped if their frequency in ``common`` is too high to disclose even the document's
    most frequent entity, whose document count is ``widest``. At most ``policy.min_contexts``
    contexts are collected per term, which is enough to establish a risk.
    """
    doc_ids = []
    max_entity_freqs = []
    terms = []
    contexts = []
    for row in batch.to_pylist():
        words = [
            term.value
            for term in _extract_terms(row["text"], finder.mentions(row["text"]))
        ]
        freq_cutoff = row["widest"] * 2**policy.min_doubt + 1
        term_contexts = defaultdict(set)
        for i, word in enumerate(words):
            for term in (
                word,
                *[f"{word[:n]}*" for n in policy.prefix_lengths if len(word) > n],
            ):
                if (
                    common.get(term, 0) < freq_cutoff
                    and len(term_contexts[term]) < policy.min_contexts
                ):
                    context = " ".join(
                        words[max(i - policy.reach, 0) : i + policy.reach + 1]
                    )
                    digest = hashlib.blake2b(context.encode(), digest_size=8).digest()
                    term_contexts[term].add(int.from_bytes(digest, signed=True))
        doc_ids += [row["doc_id"]] * len(term_contexts)
        max_entity_freqs += [row["widest"]] * len(term_contexts)
        terms += term_contexts
        contexts += map(sorted, term_contexts.values())
    return doc_ids, max_entity_freqs, terms, contexts


def _count_cooccurrences(
    texts: DataFrame,
    mentions: DataFrame,
    finder: IdentifierDetector,
    policy: SanitisationPolicy,
    scratch: Scratch,
) -> DataFrame:
    """Count the documents (``n``) and ``contexts`` in which each ``term`` and ``entity`` co-occur.

    An entity's document count is an upper bound on its co-occurrences. Pairs that are safe even at
    that bound, given the term's document frequency (``holders``), are dropped before aggregation.
    """

    def may_disclose(doc_count_col: str) -> str:
        return f"log2(holders / {doc_count_col}) < {policy.min_doubt}"

    representative_mentions = scratch.keep(_select_representative_entities(mentions))
    doc_freqs = scratch.keep(
        _postings(texts, tuple(set(policy.prefix_lengths)))
        .groupBy("term")
        .agg(F.sum(size("doc_ids")).alias("holders"))
    )
    total_postings = doc_freqs.selectExpr("sum(holders)").first()[0] or 0
    common = dict(
        doc_freqs.filter(col("holders") > total_postings / _COMMON_TERMS).collect()
    )
    max_entity_freqs = representative_mentions.groupBy("doc_id").agg(
        F.max("documents").alias("widest")
    )
    term_contexts = map_slices(
        prefiltered_join(texts, max_entity_freqs, ["doc_id"]),
        partial(_uses, finder, policy, common),
        "doc_id long, widest long, term string, contexts array<long>",
    )
    return (
        term_contexts.join(doc_freqs, "term")
        .filter(may_disclose("widest"))
        .join(representative_mentions, "doc_id")
        .filter(may_disclose("documents"))
        .selectExpr(
            "entity",
            "term",
            "holders",
            "posexplode_outer(contexts) AS (place, context)",
        )
        .groupBy("entity", "term", "holders")
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS n"),
            count_distinct("context").alias("contexts"),
        )
    )


def _find_risky_terms(
    texts: DataFrame,
    mentions: DataFrame,
    finder: IdentifierDetector,
    policy: SanitisationPolicy,
    scratch: Scratch,
) -> DataFrame:
    """Return each risky ``term`` and its ``replacement``.

    ``established`` is true if the risk is supported by enough distinct contexts.
    """
    lengths = sorted(policy.prefix_lengths, reverse=True)
    prefix_exprs = [
        f"if(length(term) > {n}, left(term, {n}) || '*', NULL)" for n in lengths
    ]
    prefix_array_expr = (
        f"array_compact(array({', '.join([*prefix_exprs, 'string(NULL)'])}))"
    )
    risky_terms = scratch.keep(
        _count_cooccurrences(texts, mentions, finder, policy, scratch)
        .groupBy("term", "holders")
        .agg(
            F.max("n").alias("most"),
            F.max(when(col("contexts") >= policy.min_contexts, col("n"))).alias(
                "proven"
            ),
        )
        .filter(f"log2(holders / most) < {policy.min_doubt}")
        .selectExpr(
            "term",
            f"(log2(holders / proven) < {policy.min_doubt}) IS TRUE AS established",
        )
    )
    risky_words = risky_terms.filter("NOT endswith(term, '*')")
    safe_prefixes = (
        risky_words.selectExpr("term", f"explode({prefix_array_expr}) AS prefix")
        .join(risky_terms.selectExpr("term AS prefix"), "prefix", "left_anti")
        .groupBy("term")
        .agg(max_by("prefix", F.length("prefix")).alias("replacement"))
    )
    return join_summary(risky_words, safe_prefixes, ["term"], "left").fillna(
        {"replacement": _REDACTION_PLACEHOLDER}
    )


def _postings(texts: DataFrame, prefix_lengths: tuple[int, ...]) -> DataFrame:
    """Build an inverted index from ``term`` to ``doc_ids`` for each slice.

    A prefix entry such as ``abc*`` covers every longer term that starts with ``abc``.
    """

    def build_postings(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = Words(batch["text"], ALPHANUMERIC_LOWERCASE)
            doc_ids = batch["doc_id"].to_numpy()
            encoded = words.spelled().cast(pa.string()).dictionary_encode()
            terms = encoded.dictionary
            term_ids, rows = _distinct_pairs(
                encoded.indices.to_numpy(), offsets_to_row_indices(words.bounds)
            )
            yield terms, to_list_array(doc_ids[rows], find_run_offsets(term_ids))
            for length in prefix_lengths:
                wildcards = pc.utf8_replace_slice(terms, length, len(words.data), "*")
                is_longer = pc.greater(pc.utf8_length(terms), length)
                prefixes = pc.if_else(is_longer, wildcards, None).dictionary_encode()
                prefix_ids = prefixes.indices.fill_null(-1).to_numpy()[term_ids]
                prefix_ids, prefix_rows = _distinct_pairs(
                    prefix_ids[prefix_ids >= 0], rows[prefix_ids >= 0]
                )
                yield prefixes.dictionary, to_list_array(
                    doc_ids[prefix_rows], find_run_offsets(prefix_ids)
                )

    return map_partitions(texts, build_postings, "term string, doc_ids array<long>")


def _distinct_pairs(
    term_ids: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort((term_ids.astype(np.int64) << ROW_BITS) | rows)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> ROW_BITS, pairs & ((1 << ROW_BITS) - 1)


def _extract_terms(text: str, mentions: list[Span]) -> list[Span]:
    """Return the terms that do not overlap any mention."""
    matches = _TERM_PATTERN.finditer(text.translate(_ASCII_LOWERCASE_TABLE))
    terms = [Span("term", *match.span(), match[0]) for match in matches]
    starts = [term.start for term in terms]
    ends = [term.end for term in terms]
    overlapping = {
        i
        for mention in mentions
        for i in range(
            bisect_right(ends, mention.start), bisect_left(starts, mention.end)
        )
    }
    return [term for i, term in enumerate(terms) if i not in overlapping]


def _redact_batch(finder: IdentifierDetector, batch: pa.RecordBatch) -> Columns:
    is_candidate = pc.or_(
        pc.match_substring_regex(batch["text"], finder.telltale),
        batch["replacements"].is_valid(),
    )
    redacted = []
    spans = [[] for _ in range(len(batch))]
    for i, row in zip(
        pc.indices_nonzero(is_candidate).to_pylist(),
        batch.filter(is_candidate).to_pylist(),
    ):
        text, replacements = row["text"], dict(row["replacements"] or ())
        doc_spans = finder.mentions(text)
        if replacements:
            doc_spans += [
                term
                for term in _extract_terms(text, doc_spans)
                if term.value in replacements
            ]
            doc_spans.sort(key=lambda span: span.start)
        redacted.append(_replace_spans(text, doc_spans, replacements))
        spans[i] = [span[:3] for span in doc_spans]
    texts = pc.replace_with_mask(
        batch["text"], is_candidate, pa.array(redacted, batch["text"].type)
    )
    return batch["doc_id"], texts, spans


def _replace_spans(
    text: str, spans: list[Span], replacements: Mapping[str, str]
) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            replacement = (
                replacements[span.value]
                if span.kind == "term"
                else f"[{span.kind.upper()}]"
            )
            parts += [text[cursor : span.start], replacement]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
