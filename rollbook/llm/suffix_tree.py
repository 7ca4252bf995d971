"""A probabilistic suffix tree over word fingerprints (Ron, Singer and Tishby, 1996).

Each state is a context of the last few tokens. Its parent is the context without the oldest token,
and the root is the unigram distribution. A state stores discounted probabilities for the tokens
that frequently follow it. The remaining probability mass is distributed over all other tokens in
proportion to their probability at the parent, so every state has a normalised distribution.

The suffix of a stored n-gram is also stored, and the parent of a retained state is also retained.
A token's log-probability at its longest matching state is therefore a sum with one term per state
on the path from the root: the state's backoff weight, plus a correction if the state stores the
token. Each contribution belongs to one n-gram, so a text's score is an order-independent sum over
its n-grams.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rollbook.llm.arrays import sizes_to_offsets, concat_ranges
from rollbook.llm.words import WHITESPACE_DELIMITED_LOWERCASE, Words, extended
from rollbook.operators.relations import union_all
from rollbook.storage.scratch import Scratch, materialize_for_session, release_shuffles

# Fingerprints of the text boundary markers. END is a predicted token; BEGIN is only a context.
BEGIN, END = 1, 2

# The fingerprint of the empty context.
ROOT = 0

# Additive smoothing at the root, applied to every token and to one extra out-of-vocabulary token.
PSEUDOCOUNT = 0.1

_ABSOLUTE_DISCOUNT = 0.75


class TokenSequences:
    """Texts encoded as fingerprints: ``BEGIN``, the ASCII-lowercased words, and ``END``."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, WHITESPACE_DELIMITED_LOWERCASE)
        self.bounds = sizes_to_offsets(words.counts() + 2)
        self.symbols = np.full(self.bounds[-1], END, np.uint64)
        self.symbols[self.bounds[:-1]] = BEGIN
        self.symbols[concat_ranges(self.bounds[:-1] + 1, words.counts())] = (
            words.hashes()
        )

    def grams(
        self, positions: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return end positions, context fingerprints and fingerprints of n-grams of ``length``.

        N-grams never cross text boundaries. Their end positions are selected from ``positions``,
        each of which must be the end of an n-gram that is one token shorter.
        """
        if length == 1:
            return (
                positions,
                np.full(len(positions), ROOT),
                self.symbols[positions].view(np.int64),
            )
        positions = positions[self.symbols[positions - (length - 2)] != BEGIN]
        contexts = reduce(
            extended, (self.symbols[positions - n] for n in range(length - 1, 0, -1))
        )
        keys = extended(contexts, self.symbols[positions])
        return positions, contexts.view(np.int64), keys.view(np.int64)


class SuffixTree(NamedTuple):
    """A table of ``weights`` and the number of retained states at each depth, starting at 1.

    The table has one row per ``gram`` that affects a score, with its last ``token``, its count
    ``n``, its log10 probability ``at_root`` if it is a unigram, and the ``gain`` that each
    occurrence adds. ``unknown`` is the log10 probability of out-of-vocabulary tokens at the root.
    """

    weights: DataFrame
    states_by_depth: np.ndarray
    unknown: float


def build_suffix_tree(
    ngrams: DataFrame,
    root_total: float,
    max_depth: int,
    min_count: int,
    min_divergence: float,
) -> SuffixTree:
    """Build a suffix tree from the unigrams and frequent n-grams of a corpus.

    ``ngrams`` holds each n-gram's ``length``, fingerprint ``gram``, count ``n`` and last ``token``,
    and the fingerprint of the preceding ``context``. A word that occurs fewer than ``min_count``
    times is not part of any longer n-gram, so it is excluded from all joins.

    A context is retained if its Kullback-Leibler divergence from its parent, times its count,
    exceeds ``min_divergence`` nats per stored token, or if it is a suffix of a longer retained
    context.
    """
    unigrams = ngrams.filter("length = 1").withColumns(
        {"suffix": lit(ROOT).cast("long"), "own": (col("n") + PSEUDOCOUNT) / root_total}
    )
    root_log_prob_expr = f"if(gram = {BEGIN}, 0, log10(own)) AS at_root"
    root_weights = unigrams.selectExpr(
        "gram", "token", "n", root_log_prob_expr, "0D AS gain"
    )
    is_frequent = col("n") >= min_count
    contributions = [root_weights.filter(is_frequent)]
    with Scratch(ngrams.sparkSession) as scratch:
        levels, retained_states, state_counts = [unigrams.filter(is_frequent)], None, []
        for length in range(2, max_depth + 2):
            levels.append(
                scratch.keep(
                    _compute_ngram_probabilities(
                        ngrams.filter(f"length = {length}"), levels[-1]
                    )
                )
            )
            release_shuffles(ngrams.sparkSession)
        for ngram_probs in reversed(levels[1:]):
            retained_states = scratch.keep(
                _prune_states(ngram_probs, retained_states, min_divergence)
            )
            state_counts.insert(0, retained_states.count())
            release_shuffles(ngrams.sparkSession)
            retained_ngrams = ngram_probs.join(
                retained_states.select("context", "backoff"), "context"
            )
            contributions += [
                retained_ngrams.selectExpr(
                    "gram", "token", "n", "log10(own / inherited / backoff) AS gain"
                ),
                retained_states.selectExpr(
                    "context AS gram",
                    "newest AS token",
                    "visits AS n",
                    "log10(backoff) AS gain",
                ),
            ]
        sum_exprs = (F.sum(name).alias(name) for name in ("at_root", "gain"))
        summed = union_all(contributions).groupBy("gram", "token", "n").agg(*sum_exprs)
        weights = materialize_for_session(
            summed.unionByName(root_weights.filter(~is_frequent))
        )
    release_shuffles(ngrams.sparkSession)
    return SuffixTree(
        weights, np.array(state_counts), float(np.log10(PSEUDOCOUNT / root_total))
    )


def _compute_ngram_probabilities(
    ngrams: DataFrame, lower_order: DataFrame
) -> DataFrame:
    """Add discounted (``own``) and parent (``inherited``) probabilities to n-grams of one length."""
    states = lower_order.selectExpr(
        "gram AS context", "token AS newest", "n AS visits", "suffix AS parent"
    )
    parent_probs = lower_order.selectExpr(
        "context AS parent", "token", "gram AS suffix", "own AS inherited"
    )
    return (
        ngrams.join(states, "context")
        .join(parent_probs, ["parent", "token"])
        .withColumn("own", (col("n") - _ABSOLUTE_DISCOUNT) / col("visits"))
    )


def _prune_states(
    ngram_probs: DataFrame, children: DataFrame | None, min_divergence: float
) -> DataFrame:
    """Return the retained states at one depth, with their backoff weights.

    A state is retained if it diverges enough from its parent or has retained ``children``.
    """
    states = ngram_probs.groupBy("context", "newest", "parent", "visits").agg(
        expr("count(*) AS size"),
        expr("1 - sum(own) AS rest"),
        expr("(1 - sum(own)) / (1 - sum(inherited)) AS backoff"),
        expr("sum(own * ln(own / inherited)) AS divergence"),
    )
    is_retained = expr(
        "visits * (divergence + rest * ln(backoff))"
    ) > min_divergence * col("size")
    if children is not None:
        parents = children.selectExpr("parent AS context", "true AS needed").distinct()
        states = states.join(parents, "context", "left")
        is_retained = is_retained | col("needed")
    return states.filter(is_retained).select(
        "context", "newest", "parent", "visits", "backoff"
    )
