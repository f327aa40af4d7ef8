import re
import textwrap

import pytest

from flightpulse.llm import licenses, queries
from flightpulse.llm.license_templates import LICENSE_TEXTS, build_template_rows
from flightpulse.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, get_explain_plan
from tests.frames import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    create_documents_df,
    generate_text,
    create_documents_df_with_ids,
)

MIT_NOTICE = "Released under the MIT License."


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def brute_force_license_match(text, templates):
    matches = []
    for passage in map(
        bigrams, [*text.split("\n"), *re.split(r"\n[^\w\n]*\n", text), text]
    ):
        best_match = min(
            (-2 * len(passage & template) / (len(passage) + len(template)), n)
            for n, template in templates
        )
        matches += [best_match] if -best_match[0] >= licenses.MIN_DICE else []
    negated_dice, name = min(matches, default=(None, None))
    return name, negated_dice and -negated_dice, sorted({name for _, name in matches})


def test_detects_notices_reflowed_paragraphs_and_license_files(spark):
    comment = textwrap.indent(textwrap.fill(LICENSE_TEXTS["GPL-2.0"], 40), "# ")
    license_file = "Copyright 2020 A. Nobody\n" + LICENSE_TEXTS["MIT"].replace(
        "\n", "\n\n"
    )
    texts = [
        f"{generate_text(0)}\nLICENSED UNDER CC-BY-NC 4.0\n{generate_text(1)}\n(c) All rights reserved",
        f"{comment}\n#\n{generate_text(2, 300)}",
        license_file,
        f"{generate_text(3, 400_000)}\n{MIT_NOTICE}",
        f"{generate_text(4)} the MIT License was discussed {generate_text(5)}",
    ]
    assert collect_ordered_by_id(
        scan_licenses(create_documents_df(spark, texts + EDGE_CASE_TEXTS)),
        "license",
        "licenses",
    ) == [
        ("CC-BY-NC-4.0", ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"]),
        ("GPL-2.0", ["GPL-2.0"]),
        *[("MIT", ["MIT"])] * 2,
        *[(None, [])] * (1 + len(EDGE_CASE_TEXTS)),
    ]


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_size_filter_keeps_matches_at_threshold(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_BIGRAMS", broadcast_limit)
    rows = [
        ("b", "1 2 3 4 5 6 7"),
        ("a", "1 2 3 4 5 6 7"),
        (None, "1 2"),
        ("c", None),
        ("d", "1"),
    ]
    templates_df = create_df(spark, "license string, text string", rows)
    texts = [
        " ".join(map(str, range(1, num_words + 1)))
        for num_words in (1, 2, 4, 5, 7, 10, 11)
    ]
    no_match, at_threshold = (None, None), ("a", 0.8)
    result = scan_licenses(create_documents_df(spark, texts), templates_df)
    assert collect_ordered_by_id(result, "license", "dice") == [
        no_match,
        no_match,
        no_match,
        at_threshold,
        ("a", 1.0),
        at_threshold,
        no_match,
    ]


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    docs_df = create_documents_df_with_ids(
        spark, [(1, MIT_NOTICE), (1, "other"), (None, MIT_NOTICE), (None, None)]
    )
    expected = [(1, "MIT"), (1, None), (None, "MIT"), (None, None)]
    assert_same_rows(scan_licenses(docs_df).select("doc_id", "license"), expected)


def test_sample_matches_brute_force_without_python_udfs(spark, sample_dir):
    templates = [(name, bigrams(text)) for name, text in build_template_rows()]
    texts = collect_ordered_by_id(
        queries.read_table(spark, sample_dir, "documents"), "text"
    )
    result = queries.document_licenses(spark, sample_dir)
    expected = [brute_force_license_match(text, templates) for text in texts]
    assert collect_ordered_by_id(result, "license", "dice", "licenses") == expected
    assert sum(name is not None for name, _, _ in expected) > 20
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|NestedLoop|Cartesian", get_explain_plan(result)
    )
