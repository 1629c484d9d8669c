"""Synthetic texts and reference implementations shared by the operator tests."""

import re

from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünïcödé  ΟΔΟΣ İstanbul straße\u00a0nbsp\u2028line 漢字 😀 e\u0301",
    "nul\x00inside \x1c\x1f\x85 controls\r\nand\n\nblank lines\n",
]

# Names that the operators use for their internal and output columns.
CONFLICTING_COLUMN_NAMES = """
    block rows key digest size kind node component_id n_words kept probability label matches line
    number masked leaf form dropped secrets scan trip token_ids col pos seed words content payload
    visit original position url_key sort_key capture_number range file_name place
""".split()


def words_of(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_random_words(rng, count, vocab_size=10**6):
    """Return ``count`` alphabetic words sampled uniformly from ``vocab_size`` distinct words."""
    digit_to_letter = str.maketrans("0123456789", "bakelimopu")
    return [
        str(rng.randrange(vocab_size)).translate(digit_to_letter) for _ in range(count)
    ]


def make_near_duplicate(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` of its words replaced by random words."""
    parts = re.split(r"(\s+)", text)
    for index in rng.sample(range(0, len(parts), 2), num_edits):
        parts[index] = generate_random_words(rng, 1)[0]
    return "".join(parts)


def with_conflicting_columns(df):
    names = [*CONFLICTING_COLUMN_NAMES, "odd.name"]
    return df.select("*", *(lit("extra").alias(name) for name in names))


def edit_distance(pattern, text, anywhere=False):
    """Compute the Levenshtein distance by evaluating the full dynamic programming table.

    With ``anywhere``, return the minimum distance to any substring of ``text``.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
