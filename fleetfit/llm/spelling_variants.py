"""Map spelling variants in a corpus to more frequent words at edit distance one."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from fleetfit.functions.sql import with_column_exprs, double, to_aliased_columns
from fleetfit.llm.word_trie import find_one_edit_pairs
from fleetfit.partitioning.joins import skew_join
from fleetfit.runtime import materialize

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MIN_WORD_LENGTH = 5


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every run of at least ``min_length`` Latin-1 letters.

    Only A-Z are lowercased. Texts are never truncated, and null or empty texts produce no words.
    Rows are not deduplicated, and other columns are ignored regardless of name.
    """
    extract_expr = (
        f"regexp_extract_all(text, r'{LETTER_PATTERN}{{{max(min_length, 1)},}}', 0)"
    )
    occurrences = docs.selectExpr("doc_id", f"explode({extract_expr}) AS word")
    lowercase_expr = f"translate(word, '{ascii_uppercase}', '{ascii_lowercase}')"
    return with_column_exprs(
        occurrences, word=f"IF(word RLIKE '[A-Z]', {lowercase_expr}, word)"
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 3,
    dominance: float = 2.0,
) -> DataFrame:
    """Return a row per ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution.
    A word's ``form`` is its most frequent neighbour, provided it is at least ``dominance`` times as
    frequent as the word; ties go to the first in code-point order. ``root`` is the last word in the
    chain of forms. ``n`` and ``form_n`` are occurrence counts, and ``n_near`` is the neighbour count.

    Null words and other columns are ignored. There is no maximum word length, and empty input
    returns no rows.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could run in a circle")
    grouped = occurrences.where(f"length(word) >= {min_length}").groupBy("word")
    word_counts = materialize(
        grouped.agg(*to_aliased_columns(n="count(*)")).where(f"n >= {min_count}")
    )

    neighbours = find_one_edit_pairs(word_counts).selectExpr(
        "stack(2, word, other, other, word) AS (word, other)"
    )
    neighbours = skew_join(
        neighbours,
        word_counts.selectExpr("word AS other", "n AS other_n"),
        ["other"],
        "inner",
    )
    agg_exprs = to_aliased_columns(
        n_near="count(*)", best="min(struct(-other_n AS rank, other, other_n))"
    )
    is_dominant = f"best.other_n >= {double(dominance)} * n"
    word_forms = word_counts.join(
        neighbours.groupBy("word").agg(*agg_exprs), "word", "left"
    ).selectExpr(
        "word",
        f"IF({is_dominant}, best.other, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"IF({is_dominant}, best.other_n, NULL) AS form_n",
    )
    word_forms = materialize(word_forms)
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops each round."""
    roots = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        joined_df = materialize(
            skew_join(roots, roots.toDF("root", "further"), ["root"])
        )
        roots = joined_df.selectExpr("word", "coalesce(further, root) AS root")
        if joined_df.where("further IS NOT NULL").isEmpty():
            return roots
