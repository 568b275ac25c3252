"""Fuzzy matching of mistyped codes to known codes, using the symmetric delete algorithm.

Two strings within edit distance d become equal after deleting at most d characters from each. Codes are therefore
joined on their deletion variants, and the edit distance is computed only for the resulting candidate pairs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.operators.rows import first_per_key, select_with_computed

_DELETION_VARIANTS_SQL = """
    array_distinct(transform(
        sequence(0, length(remnant)), kept -> concat(left(remnant, kept), substr(remnant, kept + 2))))"""


def find_closest_codes(
    input_codes: DataFrame, known_codes: DataFrame, code_col: str, max_distance: int
) -> DataFrame:
    """Return the closest known code within ``max_distance`` of each input, as ``suggested_code`` and ``distance``.

    Matching ignores ASCII case, and ties are broken by the code's sort order.
    """
    upper_code = F.translate(code_col, ascii_lowercase, ascii_uppercase)
    max_known_length = known_codes.agg(F.max(F.length(code_col))).scalar()
    matchable_codes = input_codes.filter(
        F.length(code_col) <= max_known_length + max_distance
    )
    left = _with_deletion_variants(
        select_with_computed(matchable_codes, code_col, typed=upper_code),
        "typed",
        max_distance,
    )
    right = _with_deletion_variants(
        select_with_computed(
            known_codes, suggested_code=F.col(code_col), known=upper_code
        ),
        "known",
        max_distance,
    )
    candidates = select_with_computed(
        left.join(right, "remnant"),
        code_col,
        "suggested_code",
        distance=F.levenshtein("typed", "known", max_distance),
    )
    return first_per_key(
        candidates.filter("distance >= 0"), [code_col], ["distance", "suggested_code"]
    )


def _with_deletion_variants(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    variants = df.withColumn("remnant", F.col(text_col))
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "remnant", F.explode(F.expr(_DELETION_VARIANTS_SQL))
        )
    return variants.distinct()
