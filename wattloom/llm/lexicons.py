"""Count lexicon matches in texts and mine new terms from labelled documents.

A term is either a lowercase word or a stem followed by ``*``, which matches every word with that prefix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import (
    to_list_array,
    deduplicate_pairs,
    get_list_lengths,
    map_text_batches,
    lengths_to_parent_indices,
)
from wattloom.llm.limits import warn_limit_reached
from wattloom.workspace import materialize

# A stem matches a document if enough distinct words start with it, both in number and relative to the word count.
_STEM_LENGTHS = range(4, 10)
_MIN_FORMS = 2
_MIN_FORM_SHARE = 0.003

# Mining thresholds. Words need more support than stems because a single occurrence is enough to match a document.
_MIN_STEM_SUPPORT = 2
_MIN_WORD_SUPPORT = 4
_MIN_PRECISION = 0.65

# Multiplier applied to a document's weight each time a selected term covers it.
_EXPLAINED_WEIGHT = 0.25


@dataclass(frozen=True)
class MiningLimits:
    """Caps on the top-support ``candidates`` collected (words and stems separately) and on the ``terms`` selected."""

    candidates: int = 2000
    terms: int = 200


@dataclass(frozen=True)
class Words:
    """Tokenized lowercase texts. Tokens are runs of letters, marks and digits, stored as ``vocabulary`` indices."""

    vocabulary: pa.Array
    owners: np.ndarray
    ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts. The regex is slow, so it runs only on the distinct whitespace-delimited chunks."""
        chunks = pc.ascii_split_whitespace(texts)
        encoded_chunks = chunks.flatten().dictionary_encode()
        tokens = pc.split_pattern_regex(encoded_chunks.dictionary, r"[^\pL\pM\pN]+")
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        words = tokens.flatten().filter(is_word).dictionary_encode()
        words_per_chunk = np.bincount(
            lengths_to_parent_indices(get_list_lengths(tokens))[is_word],
            minlength=len(tokens),
        )
        chunk_word_ids = to_list_array(words.indices, words_per_chunk).take(
            encoded_chunks.indices
        )
        row_ids = np.repeat(
            lengths_to_parent_indices(get_list_lengths(chunks)),
            get_list_lengths(chunk_word_ids),
        )
        return cls(
            words.dictionary,
            row_ids,
            chunk_word_ids.flatten().to_numpy(),
            np.bincount(row_ids, minlength=len(texts)),
        )

    def hits(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the total and distinct counts of words matching ``terms`` in each text."""
        exact_terms = pa.array(
            [term for term in terms if not term.endswith("*")], self.vocabulary.type
        )
        in_lexicon = pc.is_in(self.vocabulary, exact_terms)
        if stems := [rf"\Q{term[:-1]}\E" for term in terms if term.endswith("*")]:
            in_lexicon = pc.or_(
                in_lexicon,
                pc.match_substring_regex(self.vocabulary, f"^(?:{'|'.join(stems)})"),
            )
        match_indices = np.flatnonzero(
            in_lexicon.to_numpy(zero_copy_only=False)[self.ids]
        )
        row_ids = self.owners[match_indices]
        n_texts = len(self.counts)
        return np.bincount(row_ids, minlength=n_texts), np.bincount(
            deduplicate_pairs(row_ids, self.ids[match_indices])[0], None, n_texts
        )


def mine_terms(
    examples: DataFrame,
    known_terms: Sequence[str],
    negative_weight: float,
    limits: MiningLimits = MiningLimits(),
) -> list[str]:
    """Mine words and stems that predict the positive class from a bounded sample of ``text`` and ``label`` (0 or 1).

    Each negative row represents ``negative_weight`` times as many documents as a positive row. Rows are deduplicated,
    and texts that match ``known_terms`` are skipped as already covered. Terms are selected greedily by marginal
    coverage, so the rare words of a frequently copied text are not all selected. Warns if any of ``limits`` is reached.
    """

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(pc.utf8_lower(batch["text"]))
            is_uncovered = words.hits(known_terms)[0] == 0
            for row_ids, terms, form_counts in _iter_candidate_terms(words):
                doc_columns = {
                    "doc": batch["doc"].take(row_ids),
                    "label": batch["label"].take(row_ids),
                }
                yield pa.record_batch(
                    {**doc_columns, "term": terms, "forms": form_counts}
                ).filter(is_uncovered[row_ids])

    texts = examples.select(
        F.xxhash64("text").alias("doc"), F.col("label").cast("long"), "text"
    )
    matches = materialize(
        map_text_batches(
            texts.distinct(),
            extract_candidates,
            "doc long, label long, term string, forms long",
        )
    )
    counts = matches.groupBy("term").agg(
        F.sum("label").alias("positive"), F.sum(1 - F.col("label")).alias("negative")
    )
    counts = counts.withColumn("is_stem", F.col("term").endswith("*"))
    is_supported = F.col("positive") >= F.when(
        F.col("is_stem"), _MIN_STEM_SUPPORT
    ).otherwise(_MIN_WORD_SUPPORT)
    is_precise = _meets_min_precision(
        F.col("positive"), F.col("negative") + 0.5, negative_weight
    )
    counts = materialize(counts.filter(is_supported & is_precise))
    if (
        n_candidates := max(
            counts.agg(F.count_if("is_stem"), F.count_if(~F.col("is_stem"))).first()
        )
    ) > limits.candidates:
        warn_limit_reached(
            f"only the best {limits.candidates} of {n_candidates} candidate terms are considered"
        )

    counts_by_type = (
        counts.filter(F.col("is_stem") == is_stem) for is_stem in (True, False)
    )
    stems, words = (
        df.orderBy(F.desc("positive"), "term").limit(limits.candidates)
        for df in counts_by_type
    )
    positive_matches = matches.filter("label = 1").join(
        F.broadcast(stems.union(words)), "term"
    )
    return _select_terms_greedily(
        positive_matches.select("doc", "term", "forms", "negative").toArrow(),
        negative_weight,
        limits.terms,
    )


def _meets_min_precision(
    positive: Column | np.ndarray, negative: Column | np.ndarray, weight: float
) -> Column | np.ndarray:
    return positive >= _MIN_PRECISION * (positive + weight * negative)


def _iter_candidate_terms(
    words: Words,
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """Yield text indices, terms and word form counts, first for whole words and then for each stem length."""
    row_ids, word_ids = deduplicate_pairs(words.owners, words.ids)
    vocabulary = words.vocabulary.cast(pa.string())
    yield row_ids, vocabulary.take(word_ids), np.ones_like(row_ids)
    lengths = pc.utf8_length(vocabulary).to_numpy()[word_ids]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        pairs, form_counts = np.unique(
            (row_ids << 32 | stems.indices.to_numpy()[word_ids])[lengths >= length],
            return_counts=True,
        )
        is_match = form_counts >= np.maximum(
            _MIN_FORMS, _MIN_FORM_SHARE * words.counts[pairs >> 32]
        )
        terms = pc.binary_join_element_wise(
            stems.dictionary.take(pairs[is_match] & 0xFFFFFFFF), "*", ""
        )
        yield pairs[is_match] >> 32, terms, form_counts[is_match]


def _select_terms_greedily(
    matches: pa.Table, negative_weight: float, max_terms: int
) -> list[str]:
    """Select terms by greedy set cover of the positive documents. Ties go to more word forms, then the longer term."""
    terms, first_rows, term_ids = np.unique(
        matches["term"].to_pylist(), return_index=True, return_inverse=True
    )
    terms, doc_ids = (
        terms.tolist(),
        np.unique(matches["doc"].to_numpy(), return_inverse=True)[1],
    )
    negative = matches["negative"].to_numpy()[first_rows]
    form_counts = np.bincount(term_ids, matches["forms"].to_numpy())
    min_support = np.array(
        [
            _MIN_STEM_SUPPORT if term.endswith("*") else _MIN_WORD_SUPPORT
            for term in terms
        ]
    )

    selected = []
    doc_weights = np.ones(len(matches))
    is_eligible = np.ones(len(terms), bool)
    while True:
        positive = np.bincount(term_ids, doc_weights[doc_ids], len(terms))
        is_eligible &= (positive >= min_support) & _meets_min_precision(
            positive, negative + 0.5, negative_weight
        )
        if not is_eligible.any():
            return selected
        if len(selected) == max_terms:
            warn_limit_reached(f"more than {max_terms} terms could be mined")
            return selected
        gain = positive - negative_weight * negative
        best = max(
            np.flatnonzero(is_eligible),
            key=lambda i: (gain[i], form_counts[i], len(terms[i])),
        )
        selected.append(terms[best])
        doc_weights[doc_ids[term_ids == best]] *= _EXPLAINED_WEIGHT
        is_eligible &= [
            not _subsumes(term, terms[best]) and not _subsumes(terms[best], term)
            for term in terms
        ]


def _subsumes(term: str, other: str) -> bool:
    return term == other or term.endswith("*") and other.startswith(term[:-1])
