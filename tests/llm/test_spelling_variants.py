import random
import re
from collections import Counter
from itertools import combinations, product
from os.path import commonprefix

import pytest

from fleetfit.llm.spelling_variants import (
    find_spelling_variants,
    extract_word_occurrences,
)
from fleetfit.llm.word_trie import find_one_edit_pairs, build_trie_edges
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)


def is_one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    prefix_len = len(commonprefix([left, right]))
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def find_variant_pairs(words):
    ordered = sorted(words, key=lambda word: (len(word), word), reverse=True)
    return Counter(
        pair for pair in combinations(ordered, 2) if is_one_edit_apart(*pair)
    )


def brute_force(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    preferred_forms = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        preferred_forms[word] = (
            best if best and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return Counter(
        (
            word,
            preferred_forms[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms[word]),
        )
        for word, n in counts.items()
    )


def make_words_df(spark, words):
    return spark.createDataFrame([(word,) for word in words], "word string")


def collect_spelling_variants(docs):
    return to_multiset(find_spelling_variants(extract_word_occurrences(docs)), "*")


def test_finds_each_one_edit_pair_once_among_short_words(spark):
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product("a$😀", repeat=size)
    ]
    assert to_multiset(
        find_one_edit_pairs(make_words_df(spark, words)), "*"
    ) == find_variant_pairs(words)


def test_finds_edits_inside_long_trie_edges_with_skewed_prefix(cramped_spark):
    rng = random.Random(1)
    words = {"commonstart" + "abcabcéaabb"}
    while len(words) < 400:
        word = rng.choice(sorted(words))
        pos = rng.randrange(8 * (len(words) % 4 > 0), len(word) + 1)
        words.add(
            word[:pos] + rng.choice(["", *"abcé"]) + word[pos + rng.randrange(2) :]
        )
    assert to_multiset(
        find_one_edit_pairs(make_words_df(cramped_spark, words)), "*"
    ) == find_variant_pairs(words)


def test_trie_compresses_non_branching_paths(spark):
    edges_df = build_trie_edges(
        make_words_df(spark, ["colourful", "colourise", "colonists"])
    )
    assert set(
        to_multiset(edges_df.where("NOT backwards"), "node", "label", "depth")
    ) == {
        ("colo", "nists$", 0),
        ("colo", "ur", 0),
        ("colour", "ful$", 2),
        ("colour", "ise$", 2),
    }


def test_preferred_forms_require_double_count_break_ties_by_code_point_and_resolve_to_root(
    spark,
):
    # Synthetic misspellings: a five-step chain, a tie, and a word just below the dominance threshold.
    counts = {"z" * (5 + step): 3 * 2**step for step in range(6)}
    counts |= {
        "tiedx": 3,
        "tiedé": 6,
        "tiedy": 6,
        "close": 4,
        "closer": 7,
        "rarer": 2,
        "tiny": 9,
    }
    texts = [" ".join([word] * n) for word, n in counts.items()]
    actual = collect_spelling_variants(documents(spark, list(enumerate(texts))))
    assert actual == brute_force(texts)
    assert {row[:3] for row in actual} >= {
        ("zzzzz", "zzzzzz", "z" * 10),
        ("tiedx", "tiedy", "tiedy"),
        ("close", None, "close"),
    }


def test_handles_edge_case_rows_mixed_case_and_long_words(spark):
    long_word = "ab" * 150_000
    rows = [row for row in make_edge_case_rows() if row[0] != 30]
    rows += [(40, "ÉCOLE École école, éCOLE;Écoles×" * 3), (None, f"{long_word} " * 6)]
    rows += [(41, f"{long_word[:200_000]}{long_word[200_001:]}")] * 3
    docs = with_clashing_columns(documents(spark, rows))
    assert collect_spelling_variants(docs) == brute_force(text for _, text in rows)


def test_null_words_and_empty_input_return_no_rows(spark):
    assert find_spelling_variants(make_words_df(spark, [None] * 4)).collect() == []
    assert not collect_spelling_variants(documents(spark, []))


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        find_spelling_variants(make_words_df(spark, []), dominance=1)
