import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import product

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from dimlake.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
    recurring_templates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    make_near_duplicate,
    with_conflicting_columns,
    words_of,
)
from tests.support.results import assert_rows, get_executed_plan


def form_of(line):
    masked = re.sub(
        r"[A-Za-z0-9]+", lambda match: match[0] if match[0].isalpha() else "<*>", line
    )
    return tuple(words_of(masked if any(map(str.isalpha, masked)) else line))


def compute_families(text_keys, candidate_groups, min_similarity_pct):
    @cache
    def build_shingles(text):
        words = words_of(text.lower())
        return {
            tuple(words[start : start + 3]) for start in range(max(len(words) - 2, 1))
        }

    families = {text: frozenset([text]) for text in text_keys}
    for group in candidate_groups:
        for text, pivot in product(
            group, [min(group, key=text_keys.get), max(group, key=text_keys.get)]
        ):
            min_length, max_length = sorted([text_keys[text][0], text_keys[pivot][0]])
            left = build_shingles(text)
            right = build_shingles(pivot)
            if max_length <= 2 * min_length and 100 * len(
                left & right
            ) >= min_similarity_pct * len(left | right):
                merged = families[text] | families[pivot]
                families.update(dict.fromkeys(merged, merged))
    return families


def find_templates(doc_key_by_text, tree):
    docs_by_form = defaultdict(set)
    for text, doc_key in doc_key_by_text.items():
        for form in filter(None, map(form_of, text.split("\n"))):
            docs_by_form[form].add(doc_key)

    def get_token_keys(form):
        return [
            (len(form), form[: tree.depth], *indexed_token)
            for indexed_token in enumerate(form)
        ]

    support = Counter()
    for form, doc_keys in docs_by_form.items():
        support.update(dict.fromkeys(get_token_keys(form), len(doc_keys)))
    templates, docs_by_template = {}, defaultdict(set)
    for form, doc_keys in docs_by_form.items():
        supports = [support[token_key] for token_key in get_token_keys(form)]
        cutoff_support = sorted(supports)[
            -math.ceil(len(form) * Fraction(str(tree.similarity)))
        ]
        if cutoff_support >= tree.min_documents:
            min_support = max(cutoff_support / 2, tree.min_documents)
            templates[form] = tuple(
                t if n >= min_support else "<*>" for t, n in zip(form, supports)
            )
            docs_by_template[templates[form]] |= doc_keys
    return templates, docs_by_template


def compute_lengths_and_hashes(texts):
    df = SparkSession.active().createDataFrame(
        [(text,) for text in texts], "text string"
    )
    rows = df.selectExpr("text", "xxhash64(text)").collect()
    return {text: (len(text.encode()), text_hash) for text, text_hash in rows}


def index_long_lines(texts, tree):
    texts_by_line = defaultdict(list)
    for text in texts:
        for words in map(words_of, text.split("\n")):
            if len(words) >= tree.long_line:
                texts_by_line[" ".join(words)].append(text)
    return texts_by_line


def find_verbatim_matches(texts_by_line, families):
    shared_bytes = Counter()
    for line, texts in texts_by_line.items():
        if len({families[text] for text in texts}) > 1:
            for text in texts:
                shared_bytes[text] += len(line.encode())
    for line, texts in texts_by_line.items():
        texts = {text for text in texts if 2 * shared_bytes[text] < len(text.encode())}
        if len({families[text] for text in texts}) > 1:
            yield from ((text, line) for text in texts if families[text] <= texts)


def reference_boilerplate_removal(rows, tree):
    text_keys = compute_lengths_and_hashes({text for _, text in rows if text})
    _, texts_by_candidate = find_templates({text: text for text in text_keys}, tree)
    texts_by_line = index_long_lines(text_keys, tree)
    candidate_groups = [*texts_by_candidate.values(), *texts_by_line.values()]
    templates, families_by_template = find_templates(
        compute_families(text_keys, candidate_groups, 60), tree
    )
    boilerplate_forms = {
        form
        for form, t in templates.items()
        if len(families_by_template[t]) >= tree.min_documents
    }
    remaining_lines = {
        line: texts
        for line, texts in texts_by_line.items()
        if form_of(line) not in boilerplate_forms
    }
    verbatim_matches = set(
        find_verbatim_matches(
            remaining_lines, compute_families(text_keys, candidate_groups, 30)
        )
    )

    def is_boilerplate(text, line):
        return (
            form_of(line) in boilerplate_forms
            or (text, " ".join(words_of(line))) in verbatim_matches
        )

    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        cleaned_text = "\n".join(
            line for line in lines if not is_boilerplate(text, line)
        )
        dropped_indices = [
            index for index, line in enumerate(lines) if is_boilerplate(text, line)
        ]
        yield doc_id, len(lines), dropped_indices, text and cleaned_text


def test_masks_variable_fields_and_preserves_prose(documents):
    rng, texts, expected = random.Random(1), [], []
    for n in range(30):
        name, town, *words = generate_random_words(rng, 8)
        day = ["Monday", "Friday", "Sunday"][n % 3]
        body_lines = [
            f"Posted by {' '.join(words)}",
            "",
            f"{n} {n * n}",
            f"第{n}章{name}",
        ]
        header = f"Posted by {name} from {town} last {day} evening"
        texts.append("\n".join([header, *body_lines, f" Page {n}  of\tv{n}x\r"]))
        expected.append((n, 6, [0, 5], "\n".join(body_lines)))
    result = find_recurring_lines(documents(texts))
    assert_rows(result, expected)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))
    assert_rows(
        recurring_templates(documents(texts)),
        [("Posted by <*> from <*> last <*> evening", 30), ("Page <*> of <*>", 30)],
    )


def test_min_documents_counts_distinct_texts(documents):
    texts = [f"three times\n{name}" for name in "abc"] + [
        f"only twice\n{name}" for name in "de"
    ]
    texts += ["a whole text\nthat is copied"] * 20 + ["within one text\n" * 20]
    result = find_recurring_lines(documents(texts), TemplateTree(min_documents=3))
    changed_df = result.where("size(dropped) > 0").select("doc_id", "text")
    assert_rows(changed_df, [(0, "a"), (1, "b"), (2, "c")])


def test_removes_boilerplate_and_preserves_prose_in_near_duplicates(documents):
    rng = random.Random(3)
    original = "\n".join(" ".join(generate_random_words(rng, 20)) for _ in range(12))
    prose = [original, *(make_near_duplicate(rng, original, 4) for _ in range(60))]
    for line in original.split("\n") * 2:
        prose.append(original.replace(line, " ".join(generate_random_words(rng, 20))))
    texts = [f"{text}\nPosted by someone last night" for text in prose]
    for name in generate_random_words(rng, 9):
        prose.append(" ".join(generate_random_words(rng, 240)))
        texts.append(f"{prose[-1]}\nPosted by {name} last night")
    assert_rows(drop_recurring_lines(documents(texts)), enumerate(prose))
    assert_rows(
        recurring_templates(documents(texts)), [("Posted by <*> last night", 10)]
    )


def test_removes_long_line_shared_by_two_unrelated_texts(documents):
    rng = random.Random(4)
    notice = "Shared under version 3 terms"

    def generate_prose(n_words=40):
        return " ".join(generate_random_words(rng, n_words))

    source = generate_prose()
    body = generate_prose(100)
    quote = generate_prose(30)
    unique_lines = [generate_prose() for _ in range(3)]
    texts_with_boilerplate = [
        f"{unique_lines[0]}\n{notice}",
        f" {notice}\r\n{unique_lines[1]}",
        f"{unique_lines[2]}\n{quote}",
    ]
    title = generate_prose(10)
    original = generate_prose(100)
    unchanged_texts = [
        *(f"{title}\n{original}", f"{title}\n{make_near_duplicate(rng, original, 18)}"),
        *(f"{generate_prose()}\njust four words here" for _ in range(9)),
        *(f"{generate_prose()}\nIt was {n} degrees at noon" for n in range(9)),
        *(source, f"{source}\n{generate_prose(200)}"),
        *(f"{body}\n{quote}", f"{body}\n{make_near_duplicate(rng, quote, 1)}"),
    ]
    docs = documents([*texts_with_boilerplate, *unchanged_texts])
    assert_rows(
        drop_recurring_lines(docs), enumerate([*unique_lines, *unchanged_texts])
    )
    assert_rows(recurring_templates(docs), [(notice, 2), (quote, 2)])


@pytest.mark.parametrize("tree", [TemplateTree(), TemplateTree(3, 1, 0.5)])
def test_matches_python_reference_on_generated_corpus(corpus, tree):
    docs = corpus("documents")
    rows = docs.select("doc_id", "text").collect()
    assert_rows(
        find_recurring_lines(docs, tree), reference_boilerplate_removal(rows, tree)
    )


def test_handles_edge_case_rows(documents):
    rng = random.Random(2)
    tree = TemplateTree(min_documents=2)
    long_line = " ".join(generate_random_words(rng, 50_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "footer\nno id"),
        *[(9, "twice\nfooter")] * 2,
        (9, "footer"),
        (10, "\nfooter\n".join(generate_random_words(rng, 30_000))),
        *[(n, f"{long_line} {word}") for n, word in enumerate(["left", "right"], 11)],
    ]
    docs = with_conflicting_columns(documents(rows))
    expected = list(reference_boilerplate_removal(rows, tree))
    assert_rows(find_recurring_lines(docs, tree), expected)
    cleaned_df = drop_recurring_lines(docs, tree)
    assert cleaned_df.columns == docs.columns
    assert_rows(
        cleaned_df.select("doc_id", "text", "dropped"),
        [(r[0], r[3], "extra") for r in expected],
    )


def test_parses_texts_once_and_joins_findings_without_sort(spark, documents, settings):
    read_count = spark.sparkContext.accumulator(0)

    def count_reads(text):
        read_count.add(1)
        return text

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings({"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0"})
    texts = [f"{n}a b{n} ago\n{n} {n}x é\n{n}a b{n} !" for n in range(10)]
    docs = documents(texts).withColumn(
        "text", udf(count_reads).asNondeterministic()("text")
    )
    result = find_recurring_lines(docs)
    # Each text is read once to parse its lines, and at most once more for comparison.
    assert len(texts) <= read_count.value <= 2 * len(texts)
    assert_rows(result, [(n, 3, [0, 1], f"{n}a b{n} !") for n in range(10)])
    assert "Sort" not in get_executed_plan(result)


def test_handles_empty_input_and_rejects_invalid_settings(documents):
    assert find_recurring_lines(documents([])).count() == 0
    with pytest.raises(ValueError, match="impossible"):
        find_recurring_lines(documents([]), TemplateTree(min_documents=1))
