"""Resolve organisation codes by fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdock.analytics.organisations import count_name_variants
from freightdock.functions.text import normalize_spaces
from freightdock.operators.skew import max_row_per_key, skew_join

# Abbreviated Russian legal forms, which may precede or follow a name or be omitted.
LEGAL_FORMS = ("ао", "гуп", "зао", "ип", "муп", "оао", "ооо", "пао", "фгуп")

# Lower-case Latin homoglyphs of Cyrillic letters, plus ё, which is often written as е.
LATIN_HOMOGLYPHS = "abcehkmoptxyё"
CYRILLIC_EQUIVALENTS = "авсенкмортхуе"

# Match methods and their confidence weights, ordered from strictest to loosest.
MATCH_METHODS = {
    "same_spelling": 1.0,
    "same_words": 0.95,
    "same_core": 0.85,
    "other_branch": 0.8,
    "other_branch_core": 0.7,
    "one_typo": 0.7,
}

# Core name length at which a one-typo match is equally likely to be a different organisation.
_DOUBTFUL_LETTERS = 3

# Matches the text before the first unquoted comma.
_BEFORE_COMMA = r"""(?:"[^"]*+"|«[^»]*+»|[„“][^“”]*+[“”]|'[^']*+'|[^,])*+"""


def propose_codes(waybills: DataFrame, wagons: DataFrame) -> DataFrame:
    """Propose the most likely code for each consignor or consignee with a name but no code.

    Uses the strictest ``method`` that yields a match and picks its most frequently mentioned code.
    ``confidence`` is that code's share of the mentions multiplied by the method's weight, which
    for typo matches decreases with shorter names. The proposal is null if nothing matches.

    To avoid pairwise comparison, each name is expanded into match keys (signatures). Known names
    are aggregated to the best code per match key, so matching reduces to an equi-join.
    """
    parties = waybills.selectExpr(
        "waybill_id",
        """stack(2, 'consignor', consignor_code, consignor, 'consignee', consignee_code, consignee)
           AS (role, code, org_name)""",
    )
    missing_code = parties.withColumn(
        "name", normalize_spaces(F.col("org_name"))
    ).filter("code IS NULL AND name IS NOT NULL")
    join_keys = ["strictness", "signature"]
    mention_counts = (
        _with_match_keys(
            count_name_variants(waybills, wagons).filter("name IS NOT NULL")
        )
        .groupBy(*join_keys, "org_code")
        .agg(
            F.sum("mentions").alias("votes"),
            F.max(F.struct("mentions", "name")).alias("spelling"),
        )
    )
    sort_key = F.struct("votes", F.bitwise_not("org_code"), "org_code", "spelling.name")
    best_codes = mention_counts.groupBy(*join_keys).agg(
        F.max(sort_key).alias("winner"),
        (F.max("votes") / F.sum("votes")).alias("confidence"),
    )
    lookup_keys = _with_match_keys(missing_code.select("name").distinct())
    matches = skew_join(lookup_keys, best_codes, join_keys, "inner")
    matches = matches.withColumn("confidence", F.col("confidence") * F.col("trust"))
    proposals = max_row_per_key(
        matches, ["name"], [-F.col("strictness"), "winner", "confidence"]
    )
    return skew_join(missing_code, proposals, ["name"], "left").select(
        *("waybill_id", "role", "org_name"),
        F.col("winner.org_code").alias("proposed_code"),
        F.col("winner.name").alias("matched_name"),
        F.get(F.lit(list(MATCH_METHODS)), "strictness").alias("method"),
        "confidence",
    )


def _with_match_keys(names: DataFrame) -> DataFrame:
    """Return one row per name and match key; ``strictness`` indexes into ``MATCH_METHODS``.

    ``core`` is the name without its legal form. ``head`` also drops the branch suffix after the
    first unquoted comma, unless only a legal form would remain. Two ``head`` values are a one-typo
    match if their digits are equal and their letters are equal after at most one deletion each.
    """

    def extract_sorted_words(name: Column) -> Column:
        return F.array_join(F.sort_array(_tokenize_name(name)), " ")

    def extract_core(name: Column) -> Column:
        return F.array_join(
            F.filter(_tokenize_name(name), lambda word: ~word.isin(*LEGAL_FORMS)), ""
        )

    name = F.col("name")
    prefix = F.regexp_extract(name, _BEFORE_COMMA, 0)
    head = F.when(extract_core(prefix) != "", prefix).otherwise(name)
    variants = names.withColumns(
        {"words": extract_sorted_words(name), "core": extract_core(name)}
    )
    variants = variants.withColumns(
        {"head_words": extract_sorted_words(head), "head": extract_core(head)}
    )
    variants = variants.selectExpr(
        "*",
        r"regexp_replace(head, r'\p{N}', '') AS letters",
        r"regexp_replace(head, r'\P{N}', '') AS digits",
    )
    deletions = """transform(
        sequence(0, length(letters)), cut -> left(letters, cut) || substr(letters, cut + 2))"""
    typo_keys = (
        f"transform(array_except({deletions}, array('')), rest -> rest || digits)"
    )
    exact_keys = ", ".join(
        f"array({column})" for column in ("name", "words", "core", "head_words", "head")
    )
    keys_by_method = f"array({exact_keys}, {typo_keys})"
    weight = F.get(F.lit(list(MATCH_METHODS.values())), "strictness")
    length_factor = F.length("letters") / (F.length("letters") + _DOUBTFUL_LETTERS)
    is_typo = F.col("strictness") == len(MATCH_METHODS) - 1
    return (
        variants.filter("core != ''")
        .selectExpr("*", f"posexplode({keys_by_method}) AS (strictness, signatures)")
        .withColumn("trust", F.when(is_typo, weight * length_factor).otherwise(weight))
        .select(
            *names.columns,
            "strictness",
            "trust",
            F.explode("signatures").alias("signature"),
        )
    )


def _tokenize_name(name: Column) -> Column:
    normalized = F.translate(F.lower(name), LATIN_HOMOGLYPHS, CYRILLIC_EQUIVALENTS)
    unaccented = F.regexp_replace(
        F.replace(normalized, F.lit("й"), F.lit("и")), r"\p{M}", ""
    )
    return F.regexp_extract_all(unaccented, F.lit(r"[\p{L}\p{N}]+"), 0)
