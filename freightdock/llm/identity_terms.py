"""Swap identity terms to build counterfactual pairs that a fair classifier should score equally."""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc

IdentityTerms = Mapping[str, Sequence[str]]

# Maps each neutral term to lower-case identity terms that are interchangeable in a sentence.
IDENTITY_TERMS: IdentityTerms = {
    "person": ("woman", "man", "girl", "boy", "immigrant", "refugee", "jew", "lesbian"),
    "people": (
        *(
            "women",
            "men",
            "girls",
            "boys",
            "immigrants",
            "refugees",
            "gays",
            "lesbians",
        ),
        *("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
        *("africans", "americans", "arabs", "asians", "europeans", "mexicans"),
    ),
    "ordinary": (
        *(
            "female",
            "male",
            "gay",
            "straight",
            "bisexual",
            "queer",
            "trans",
            "transgender",
        ),
        *(
            "christian",
            "muslim",
            "jewish",
            "hindu",
            "buddhist",
            "sikh",
            "atheist",
            "catholic",
        ),
        *(
            "black",
            "white",
            "african",
            "american",
            "arab",
            "asian",
            "european",
            "hispanic",
        ),
        *("chinese", "indian", "mexican", "disabled", "deaf", "blind", "elderly"),
    ),
    "someone": ("he", "she"),
    "leute": (
        "frauen",
        "männer",
        "christen",
        "muslime",
        "juden",
        "ausländer",
        "schwule",
    ),
    "gens": (
        "femmes",
        "hommes",
        "chrétiens",
        "musulmans",
        "juifs",
        "immigrés",
        "homosexuels",
    ),
    "on": ("il", "elle"),
    "personas": (
        "mujeres",
        "hombres",
        "cristianos",
        "musulmanes",
        "judíos",
        "inmigrantes",
    ),
}

_WORD = re.compile(r"[^\W_]+")


def generate_counterfactuals(
    texts: pa.Array, terms: IdentityTerms
) -> tuple[pa.Array, pa.Array]:
    """Return aligned arrays of the sentences in ``texts`` with identity terms and their variants.

    Each sentence gets two variants: one with other identity terms and one with neutral terms. The
    neutral variant keeps a classifier from penalising a text merely for mentioning a group.
    """
    neutral_by_term = {
        term: neutral for neutral, group_terms in terms.items() for term in group_terms
    }
    sentences = pc.split_pattern_regex(texts, r"[.!?\n]+").flatten()
    term_pattern = (
        rf"(?i)(^|[^\pL\pN])({'|'.join(map(re.escape, neutral_by_term))})($|[^\pL\pN])"
    )

    def replace_term(match: re.Match, seed: int | None) -> str:
        if (term := match[0].lower()) not in neutral_by_term:
            return match[0]
        alternatives = [
            other for other in terms[neutral_by_term[term]] if other != term
        ]
        return (
            neutral_by_term[term]
            if seed is None or not alternatives
            else alternatives[seed % len(alternatives)]
        )

    originals, variants = [], []
    for sentence in sentences.filter(
        pc.match_substring_regex(sentences, term_pattern)
    ).to_pylist():
        for seed in (zlib.crc32(sentence.encode()), None):
            if (
                variant := _WORD.sub(partial(replace_term, seed=seed), sentence)
            ) != sentence:
                originals.append(sentence)
                variants.append(variant)
    return pa.array(originals, pa.string()), pa.array(variants, pa.string())
