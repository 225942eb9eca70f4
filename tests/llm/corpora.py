"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka ki ko na no mi mu ra ri su ta to".split(),
    "bb": "schw ung ein ber lich keit ä ü str pf".split(),
    "cc": "да не то ст ов ра ни ко ль ый".split(),
}
# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = """row_key row node root value name position width size start rank part origin shard slot
score ids copy copies rate kept fingerprint lang_pred domain matches _extra_key a.b word n form
probe window vector branch page host path rule verdict listed possible canonical_url
_block""".split()


def prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def documents(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang])`` tuples."""
    records = [
        dict(zip(SCHEMA.names, row), source="web", n_chars=len(row[1] or ""))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA))


def with_clashing_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('made', 'up') AS `{name}`" for name in CLASHING_COLUMNS)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return nulls, blanks, duplicate texts, rows and ids, control characters and a very long text."""
    base_text = prose(1, 200)
    long_text = prose(2, 30_000)
    return [
        (5, base_text),
        (5, base_text),
        (3, base_text.replace(" ", "  \n", 7)),
        (9, base_text.upper()),
        (12, base_text + " coda"),
        (None, base_text),
        (None, prose(3, 40)),
        (None, None),
        (7, prose(4, 60, "bb")),
        (7, prose(5, 60, "cc") + prose(4, 60, "bb")),
        (-4, prose(5, 60, "cc")),
        (20, None),
        (21, ""),
        (22, " \t\r\n\v\f"),
        (23, " "),
        (24, "one"),
        (25, "One Two"),
        (26, "\x00" * 120),
        (27, "\x00" * 70 + "😀" * 30),
        (28, "ab" * 90),
        (29, "ba" * 40),
        (30, long_text),
        (2**62, long_text[1_000:1_400] + " | " + long_text[90_000:90_049]),
    ]


def to_multiset(df, *columns) -> Counter:
    """Count the occurrences of each tuple of values in the given columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
