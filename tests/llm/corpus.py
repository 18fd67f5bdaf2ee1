"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import create_df, read_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CLASHING_COLUMNS = """doc row size draw part group lines line position values value count words kept rule n_words rank copies
    offset target weight shard cell spans mentions shingles window template run_starts n_dropped vector score start
    ids""".split()


def random_text(seed, count, vocab_size=5_000):
    """Generate a text of ``count`` random alphabetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioustrnl")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(count)
    )


def edge_case_rows():
    """Return rows with null, empty, blank and very long texts, unusual whitespace, ties, and null and duplicate ids."""
    shared_line = "A line that several documents share."
    return [
        (1, None, None),
        (2, "", "web"),
        (3, " \t\n\r\x0b\x0c\n", "web"),
        (-4, f"{shared_line}\n{random_text(1, 80)}\n{shared_line}", "Books"),
        (5, f"  {shared_line.upper()}\r\n{random_text(2, 70)}\n", "web"),
        (5, f"  {shared_line.upper()}\r\n{random_text(2, 70)}\n", "web"),
        (5, f"{random_text(3, 60)}\n{shared_line}", "été"),
        (None, f"{shared_line}\n{random_text(4, 60)}", None),
        (None, random_text(5, 55), "web"),
        (
            6,
            "ÉCOLE İstanbul ΟΔΟΣ\xa0漢字 😀 é x\x1cy\x00z it's ~ <|endoftext|> ann@mail.example",
            "web",
        ),
        (
            2**62,
            "\n".join(random_text(seed, 60) for seed in range(100, 1_100)),
            "Books",
        ),
    ]


def create_documents_df(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_clashing_columns(df):
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_COLUMNS, "with.dot"]}
    )


def read_texts(data_dir):
    return sorted(
        (row["doc_id"], row["text"])
        for row in read_table(data_dir, "documents").to_pylist()
    )


def sort_rows(rows):
    """Sort tuples with nulls first, matching ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(plan):
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))
