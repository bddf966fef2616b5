"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TEXT = pa.string()
_ID = pa.int64()
_FLAG = pa.int32()
SCHEMAS = {
    "documents": {
        "doc_id": _ID,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _ID,
    },
    "labels": {"doc_id": _ID, "quality": _FLAG, "toxic": _FLAG},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "pages": {"page_id": _ID, "url": _TEXT, "html": _TEXT},
    "examples": {"text": _TEXT, "label": _FLAG},
}

# Column names the operators use internally, plus one that needs quoting.
CLASHING_NAMES = """
    key _key _FINDING _record _plan position line line_hash words prints shard others size value
    label copies tokens identity host path rule verdict score kept spans epoch draw domain
    n_words n_lines n_hit n_tokens n_removed component_id contaminated predicted odd.name
""".split()


def generate_text(seed: object, num_words: int, vocabulary: int = 5000) -> str:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeionrstlm"))


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words with new random tokens."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and very long texts, and null, extreme and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "\n"),
        (9005, "Zoë 😀 École\u00a0ΣΟΦΟΣ\u2028İ \x00 \x1c \x85"),
        (9006, generate_text("very long", 60_000, 10**7)),
        (9007, "y" * 200_000),
        (9008, generate_text("repeated row", 40)),
        (9008, generate_text("repeated row", 40)),
        (9009, generate_text("one id", 30)),
        (9009, generate_text("two texts", 35)),
        (None, generate_text("no id", 25)),
        (None, None),
        (-(2**63), generate_text("lowest", 21)),
        (2**63 - 1, generate_text("highest", 22)),
    ]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, padding short rows with nulls."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CLASHING_NAMES})


def assert_passed_through(result_df: DataFrame, *replaced_columns: str) -> None:
    """Assert that the caller's columns, except ``replaced_columns``, are present and unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    passthrough_columns = [
        f"`{name}`" for name in CLASHING_NAMES if name not in replaced_columns
    ]
    rows = result_df.select(passthrough_columns).distinct().collect()
    assert {value for row in rows for value in row} == {"theirs"}
