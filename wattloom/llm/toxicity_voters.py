"""Lexicon- and regex-based labeling functions that produce weak toxicity labels."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.lexicons import Words

# Common English abusive terms, by category. Other languages and in-group slang are mined from labelled documents.
ABUSE_LEXICON = {
    "insult": "clown clowns cretin* dimwit* dumb dumbass* fool fools idiot* imbecil* jerk jerks loser* moron* stupid*",
    "contempt": "despicable disgusting filth filthy garbage pathetic repulsive scum* subhuman* trash vermin worthless",
    "profanity": "asshole* bastard* bitch* bullshit crap crappy dickhead* fuck* motherfuck* shit shithead* shitty",
    "violence": "behead* exterminat* lynch lynched lynching slaughter* strangle strangled",
}
ABUSIVE_TERMS = " ".join(ABUSE_LEXICON.values()).split()
COURTEOUS_TERMS = (
    "apolog* appreciat* grateful kindly please regards sorry thank* welcome".split()
)

# Phrase patterns in RE2 syntax, matched against lowercased text.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such |nothing but |just )(?:an? )?\w+\b|\byou (?:piece|pile|sack) of\b",
    "dismissal": r"\b(?:shut (?:the \w+ )?up|go to hell|get lost|nobody (?:likes|wants) you|screw you)\b",
    "threat": r"\b(?:kill yourself|drop dead|(?:will|gonna|going to|'ll) (?:kill|hurt|beat|destroy) you)\b",
    "masked_abuse": r"\b(?:f[*#@]+c?k|sh[*#!1]+t|b[*#!1]+tch|a[*$]{2}hole|[i1]d[i1]0t|1d[i1]ot|stup1d|m0r[o0]n|l0ser)",
}

# Maps each labeling function to its polarity: 1 for toxic, -1 for clean.
LABELING_FUNCTIONS = {
    **dict.fromkeys(
        [
            *ABUSE_LEXICON,
            "mined_word",
            "mined_stem",
            *PATTERNS,
            "repeated_abuse",
            "dense_abuse",
        ],
        1,
    ),
    **dict.fromkeys(["no_abuse", "stray_abuse", "courtesy"], -1),
}

# Thresholds on the fraction of abusive words: abuse is pervasive at or above _DENSE and incidental below _STRAY.
_DENSE, _STRAY = 0.005, 0.002


def apply_labeling_functions(
    texts: pa.Array, words: Words, mined_terms: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``LABELING_FUNCTIONS`` that fire on each lowercased text, and its abuse scores."""
    lexicons = {
        **{name: terms.split() for name, terms in ABUSE_LEXICON.items()},
        "mined_word": [term for term in mined_terms if not term.endswith("*")],
        "mined_stem": [term for term in mined_terms if term.endswith("*")],
    }
    lexicon_hits = {name: words.hits(terms) for name, terms in lexicons.items()}
    hits, distinct_hits = np.sum(list(lexicon_hits.values()), axis=0)
    abuse_ratio = hits / np.maximum(words.counts, 1)

    votes = {name: count > 0 for name, (count, _) in lexicon_hits.items()}
    candidates = np.flatnonzero(_matches_regex(texts, "|".join(PATTERNS.values())))
    for name, pattern in PATTERNS.items():
        votes[name] = np.isin(
            np.arange(len(texts)),
            candidates[_matches_regex(texts.take(candidates), pattern)],
        )
    votes |= {
        "no_abuse": ~np.any(list(votes.values()), axis=0),
        "repeated_abuse": hits > 1,
        "dense_abuse": abuse_ratio >= _DENSE,
        "stray_abuse": (hits > 0) & (abuse_ratio < _STRAY),
        "courtesy": words.hits(COURTEOUS_TERMS)[0] > 0,
    }
    abuse_scores = [
        np.log1p(hits),
        np.log1p(distinct_hits),
        np.log1p(abuse_ratio / _STRAY),
    ]
    return np.column_stack(
        [votes[name] for name in LABELING_FUNCTIONS]
    ), np.column_stack(abuse_scores)


def _matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
