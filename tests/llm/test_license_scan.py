import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from lendlake.llm.license_scan import scan_licenses
from lendlake.llm.license_templates import TEMPLATES, LicenseTemplate, load_templates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_words,
    records,
    table,
    with_conflicting_columns,
)

MIT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)
FILLER = " ".join(generate_words(1, 200))


def dice_coefficient(left: list[str], right: list[str]) -> float:
    a = Counter(pairwise(left))
    b = Counter(pairwise(right))
    return 2 * (a & b).total() / (a.total() + b.total())


def test_each_embedded_template_matches_only_its_own_license(spark):
    rows = [
        (n, f"{FILLER}\n{template.text}\n{FILLER}")
        for n, template in enumerate(TEMPLATES)
    ]
    for row in records(scan_licenses(table(spark, rows))):
        [match] = row["license_matches"]
        template = TEMPLATES[row["doc_id"]]
        assert (match["license"], match["score"]) == (template.license, 1)
        assert row["text"][match["start"] : match["stop"]] == template.text.strip(
            " \n."
        )


def test_detects_reworded_notices_and_ignores_incidental_mentions(spark):
    commented = MIT.replace("AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD").replace(
        "\n", "\n * "
    )
    dual_licensed = "İ. Released under the MIT licence. LICENSED UNDER CC BY-NC 4.0!"
    reworded = "This text is licensed under the GNU General Public License v3.0"
    expected_by_text = {
        commented: (["MIT"], "permissive"),
        dual_licensed: (["CC-BY-NC-4.0", "MIT"], "non-commercial"),
        reworded: (["GPL-3.0"], "copyleft"),
        f"{FILLER}.\n" * 1000
        + "Released under CC0 1.0": (["CC0-1.0"], "public-domain"),
        "She studied at MIT and was released under the usual terms.": ([], None),
        **{text: ([], None) for text in EDGE_CASE_TEXTS},
    }
    rows = [*enumerate(expected_by_text), (None, dual_licensed), (None, dual_licensed)]
    actual = records(
        scan_licenses(
            with_conflicting_columns(table(spark, rows), "licenses", "license_matches")
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (row["licenses"], row["license_terms"]) == expected_by_text[row["text"]]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_length_filter_has_no_false_negatives(spark, threshold):
    rng = random.Random(1)
    template_words = [rng.choices("abcde", k=size) for size in (4, 7, 12, 20)]
    texts = [
        [rng.choices("abcdef", k=rng.randint(1, 5)) for _ in range(9)]
        for _ in range(200)
    ]
    docs = table(spark, enumerate("\n".join(map(" ".join, lines)) for lines in texts))
    templates = [
        LicenseTemplate("made-up", "permissive", " ".join(words))
        for words in template_words
    ]
    for row in records(scan_licenses(docs, templates, threshold)):
        spans = (
            sum(texts[row["doc_id"]][a:b], []) for a, b in combinations(range(10), 2)
        )
        best_score = max(
            dice_coefficient(span, words) for span in spans for words in template_words
        )
        actual = max((match["score"] for match in row["license_matches"]), default=None)
        assert actual == (best_score if best_score >= threshold else None)


def test_loads_templates_from_files_and_prefers_stricter_license_on_tie(
    spark, tmp_path
):
    for terms, name in (("permissive", "Lax"), ("copyleft", "Strict")):
        (tmp_path / terms).mkdir()
        (tmp_path / terms / f"{name}.txt").write_text("Share it as you found it")
    docs = table(spark, [(1, "Share it as you found it.")])
    assert records(scan_licenses(docs, load_templates(tmp_path)))[0]["licenses"] == [
        "Strict"
    ]
    assert scan_licenses(table(spark, [])).isEmpty()
