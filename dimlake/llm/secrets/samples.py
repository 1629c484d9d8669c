"""Generate synthetic training strings for use when no hand-labelled data is available.

Labels are correct by construction: random strings are sampled from common key alphabets, and
identifiers are built from real words using common naming conventions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat,
    elt,
    get,
    greatest,
    initcap,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    split,
    substring,
    transform,
    upper,
    xxhash64,
)

from dimlake.functions.sql import once
from dimlake.llm.support.documents import sanitize_text
from dimlake.llm.support.sampling import bounded_sample

SAMPLES_PER_CLASS = 20_000

# Alphabets for hexadecimal, base32, base36, base52, base62 and base64 keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words common in identifiers, which a corpus of prose may lack.
_CODE_WORDS = """
    account action address application array async authentication backup base buffer build button
    cache callback channel check client column config connection content context controller count
    create current customer data database default delete device directory document download element
    environment error event exception export factory field file filter format function get group
    handler header helper http image import index information input instance interface item job json
    key language layout length library list load local manager max message method model module name
    network new node number object option order output page parameter parse path process project
    property provider public query queue read request resource response result schema search server
    service session set settings size source start state status storage stream string system table
    task test text thread time type update upload user value version view window worker write
""".split()

_WORDS_PER_IDENTIFIER = 4
_SHORTEST_KEY, _LONGEST_KEY = 16, 48


def labelled_strings(docs: DataFrame, per_class: int = SAMPLES_PER_CLASS) -> DataFrame:
    """Generate up to ``per_class`` rows of ``value`` for each ``is_random`` label.

    Half of the identifiers use common programming words. The rest each use ASCII words from one
    sampled document, so that the corpus's own languages are not scored as random.
    """
    seeds = docs.sparkSession.range(per_class).select(col("id").alias("seed"))
    texts = docs.select(sanitize_text().alias("text")).withColumn(
        "seed", xxhash64("text")
    )
    ascii_words = regexp_extract_all(
        "text", lit(r"(?<!\S)[A-Za-z][a-z]{0,14}(?!\S)"), 0
    )
    sample = bounded_sample(texts.select("seed").distinct(), "seed", per_class // 2)
    corpus_words = (
        texts.join(broadcast(sample), "seed")
        .select("seed", once(words=ascii_words))
        .filter("size(words) > 0")
    )
    code_words = seeds.filter("seed % 2 = 1").select(
        "seed", _literal_array(_CODE_WORDS).alias("words")
    )
    identifiers = (
        corpus_words.union(code_words)
        .select("seed", _random_identifier().alias("value"))
        .distinct()
    )
    return identifiers.select("value", lit(False).alias("is_random")).union(
        seeds.select(_random_key(), lit(True))
    )


def _literal_array(values: list[str] | tuple[str, ...]) -> Column:
    return split(lit(" ".join(values)), " ")


def _random_index(n_choices: Column | int, *salts: Column | str) -> Column:
    """Return an index in ``[0, n_choices)`` determined only by the row's seed and ``salts``."""
    return pmod(xxhash64("seed", *map(lit, salts)), lit(n_choices)).cast("int")


def _random_key() -> Column:
    alphabet = _literal_array(_KEY_ALPHABETS)[
        _random_index(len(_KEY_ALPHABETS), "alphabet")
    ]
    length = _SHORTEST_KEY + _random_index(_LONGEST_KEY - _SHORTEST_KEY + 1, "length")
    characters = transform(
        sequence(lit(1), length),
        lambda i: substring(
            alphabet, _random_index(F.length(alphabet), "character", i) + 1, 1
        ),
    )
    return array_join(characters, "")


def _random_identifier() -> Column:
    n_choices = greatest(size("words"), lit(1))
    words = transform(
        sequence(lit(1), lit(_WORDS_PER_IDENTIFIER)),
        lambda i: lower(get("words", _random_index(n_choices, "word", i))),
    )
    capitalised = transform(words, lambda word: initcap(word))
    styles = [
        *(array_join(words, sep) for sep in ("", "_", "-", "/")),
        *(array_join(capitalised, sep) for sep in ("", "-")),
        concat(words[0], array_join(capitalised, "")),
        upper(array_join(words, "_")),
    ]
    number = _random_index(10**6, "number").cast("string")
    suffixes = [lit("")] * 3 + [concat(lit(sep), number) for sep in "_-"]
    return concat(
        elt(_random_index(len(styles), "style") + 1, *styles),
        elt(_random_index(len(suffixes), "ending") + 1, *suffixes),
    )
