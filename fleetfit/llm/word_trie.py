"""Find all word pairs at edit distance 1 by traversing tries stored as an edge table.

A frontier of (word, position, node, edits) states is joined with the edge table level by level.
Each state may apply one edit, and a state that then reaches a leaf has found a match.
Three optimizations keep the frontier small without missing any pairs:

* A single edit leaves one half of a word unchanged (Mihov and Schulz, 2004). Words are therefore
  indexed forward by their first half and in reverse by their second, with one trie per length.
  Traversal starts at these roots, skipping the upper levels where fan-out is highest.
* Pairs are searched in one direction only: by deleting a character or substituting a smaller one.
* Path compression merges non-branching paths into single edges, so the number of levels is not
  tied to the length of the longest word.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from fleetfit.functions.sql import with_column_exprs
from fleetfit.partitioning.joins import skew_join
from fleetfit.partitioning.timeline import Timeline, previous
from fleetfit.runtime import materialize

# Terminator appended to every word, so even a single-character word has an edge below its root.
END = "$"

_TRIE_KEYS = ["size", "backwards"]
_IS_LEAF = "length(node) > size"


def find_one_edit_pairs(words_df: DataFrame) -> DataFrame:
    """Return the unique pairs of non-null ``word`` values at edit distance 1, by code point.

    ``word`` is the longer of the two, or the greater if lengths are equal; ``other`` is its match.
    """
    edges_df = materialize(build_trie_edges(words_df))
    queries_df = words_df.selectExpr("word", "explode(array(0, 1)) AS surplus")
    frontier_df = with_column_exprs(
        _init_search_states(queries_df), position="length(node)", edits="0"
    )
    match_dfs = []
    for level in count():
        # Each edge consumes at least one character, so shallower edges can be pruned.
        states_df = materialize(
            _advance_states(frontier_df, edges_df.where(f"depth >= {level}"))
        )
        match_dfs.append(states_df.where(_IS_LEAF))
        frontier_df = states_df.where(f"NOT {_IS_LEAF}")
        if frontier_df.isEmpty():
            break
    pair_exprs = (
        f"{_restore_word('spelling')} AS word",
        f"{_restore_word('node')} AS other",
    )
    return reduce(DataFrame.union, match_dfs).selectExpr(*pair_exprs).distinct()


def build_trie_edges(words_df: DataFrame) -> DataFrame:
    """Build the edge table, with each edge's ``label``, source ``node`` and that node's ``depth``.

    A node is identified by its full prefix. Branch nodes are the longest common prefixes of
    adjacent sorted leaves. Repeating that step over branch nodes and leaves gives their parents.
    """
    leaves_df = _init_search_states(words_df.selectExpr("word", "0 AS surplus"))
    leaves_df = leaves_df.selectExpr(*_TRIE_KEYS, "node AS root", "spelling AS child")
    timeline = Timeline.of(leaves_df, ["root", *_TRIE_KEYS], ["child"])
    common_prefix = f"IF(before IS NULL, root, left(child, {_common_prefix_length('child', 'before')}))"
    nodes_df = timeline.scan(leaves_df, before=previous("child"))
    nodes_df = nodes_df.selectExpr(
        *_TRIE_KEYS, "root", f"explode(array(child, {common_prefix})) AS child"
    )
    nodes_df = timeline.scan(
        nodes_df.where("child <> root"), distinct=True, before=previous("child")
    )
    return with_column_exprs(nodes_df, node=common_prefix).selectExpr(
        *_TRIE_KEYS,
        "node",
        "substring(child, length(node) + 1) AS label",
        "length(node) - length(root) AS depth",
    )


def _init_search_states(queries_df: DataFrame) -> DataFrame:
    """Create forward and reverse root states in the tries for words ``surplus`` characters shorter."""
    sized_df = queries_df.selectExpr(
        "*",
        "length(word) - surplus AS size",
        "explode(array(false, true)) AS backwards",
    )
    terminated_df = with_column_exprs(
        sized_df, spelling=f"IF(backwards, reverse(word), word) || '{END}'"
    )
    root_expr = "left(spelling, int((size + int(backwards)) DIV 2)) AS node"
    return terminated_df.selectExpr(*_TRIE_KEYS, "spelling", "surplus", root_expr)


def _advance_states(states_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Advance each state along every edge that matches exactly or within its one-edit budget."""
    lookahead = "ascii(substring(spelling, position + {}, 1))"
    states_df = with_column_exprs(
        states_df, own=lookahead.format(1), after=lookahead.format(2)
    )
    join_condition = (
        "letter = own OR edits = 0 AND IF(surplus = 1, letter = after, letter < own)"
    )
    joined_df = skew_join(
        states_df,
        with_column_exprs(edges_df, letter="ascii(label)"),
        ["node", *_TRIE_KEYS],
        "inner",
        join_condition,
    )
    joined_df = with_column_exprs(
        joined_df, read="substring(spelling, position + 1, length(label))"
    )
    joined_df = with_column_exprs(
        joined_df,
        edit="int(read <> label)",
        same=f"IF(letter = own, {_common_prefix_length('read', 'label')}, 0)",
    )
    # Apply the edit at the first mismatch. The rest of the label must match exactly.
    remainder = (
        "substring(spelling, position + same + 2, length(label) - same - 1 + surplus)"
    )
    matches_with_edit = f"(surplus = 1 OR label < read) AND {remainder} = substring(label, same + 2 - surplus)"
    next_states_df = joined_df.where(
        f"CASE WHEN edit = 0 THEN true WHEN edits = 0 THEN {matches_with_edit} END"
    ).selectExpr(
        *_TRIE_KEYS,
        "spelling",
        "surplus",
        "node || label AS node",
        "position + length(label) + edit * surplus AS position",
        "edits + edit AS edits",
    )
    return next_states_df.where("node <> spelling")


def _common_prefix_length(left: str, right: str) -> str:
    """Return SQL for the common prefix length, in code points, of two unequal strings."""
    char_matches = f"zip_with(split({left}, ''), split({right}, ''), (a, b) -> a <=> b)"
    return f"int(array_position({char_matches}, false) - 1)"


def _restore_word(encoded_col: str) -> str:
    without_terminator = f"left({encoded_col}, length({encoded_col}) - 1)"
    return f"IF(backwards, reverse({without_terminator}), {without_terminator})"
