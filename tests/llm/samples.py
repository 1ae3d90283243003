"""Sample documents for the tests. All text is synthetic."""

import random

from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.samples import create_df

DOCUMENTS_SCHEMA = (
    StructType()
    .add("doc_id", "long")
    .add("text", "string")
    .add("lang", "string")
    .add("source", "string")
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion wh".split(),
    "de": "sch ung keit ein ge ver lich ä ü ß zu pf".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """KEY number task cell bits salt salts count key_hash row draw threshold epochs source_key listed_id
    prediction name block bucket signature kept component_id weight host verdict chosen a.b""".split()


def generate_text(seed, num_words, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text, positions, replacement="changed"):
    return " ".join(
        replacement if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def create_documents_df(spark, rows):
    """Create a DataFrame from an id-to-text mapping, or from (id, text) tuples with optional language and source."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return create_df(
        spark,
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


LONG_TEXT = generate_text("long", 150_000)

# Nulls, blank and very long texts, extreme ids, a duplicate row, and an id with two different texts.
EDGE_CASE_ROWS = [
    (-(2**63), None, None, None),
    (-5, "", "en", "a"),
    (-4, " \t\r\n", None, "a"),
    (-3, "?! 42", "en", None),
    (-2, "x" * 70_000, "en", "b"),
    (None, generate_text("no id", 60), "en", "b"),
    (None, None, None, None),
    *[(9001, generate_text("twice", 60), "en", "a")] * 2,
    (9002, "a " + generate_text("lesser", 60), "en", "a"),
    (9002, "z " + generate_text("greater", 60), "en", "a"),
    (2**63 - 1, LONG_TEXT, "en", "b"),
]


def get_texts_by_id(rows):
    """Map each non-null id to its text, keeping the lexicographically greatest text for duplicate ids."""
    rows_with_id = [row for row in rows if row[0] is not None]
    return {
        row[0]: row[1] for row in sorted(rows_with_id, key=lambda row: row[1] or "")
    }
