import random
import re
from collections import Counter

import pytest

from fleetfit.llm.__main__ import main
from fleetfit.llm.license_templates import TEMPLATES, LicenseTemplate
from fleetfit.llm.licenses import scan_licenses
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def match_licenses_brute_force(text, templates, threshold):
    words = tokenize(text)
    for template_index, template in enumerate(templates):
        phrase = tokenize(template.text)
        stride = min(2**power for power in range(10) if 2**power >= len(phrase))
        for start in range(0, len(words), stride):
            containment = len(
                set(phrase) & set(words[start : start + 2 * stride])
            ) / len(set(phrase))
            if containment >= threshold:
                positions = range(start, start + stride)
                verbatim = tuple(
                    pos for pos in positions if words[pos : pos + len(phrase)] == phrase
                )
                yield template_index, start, containment, verbatim


def assert_matches_brute_force(docs, rows, templates, threshold):
    def summarize_row(row):
        matches = (
            (m.template, m.start, m.containment, tuple(m.verbatim)) for m in row.matches
        )
        return row.doc_id, row.n_words, *sorted(matches)

    expected = Counter(
        (
            doc_id,
            len(tokenize(text)),
            *match_licenses_brute_force(text, templates, threshold),
        )
        for doc_id, text in rows
    )
    assert (
        Counter(map(summarize_row, scan_licenses(docs, templates, threshold).collect()))
        == expected
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(cramped_spark, threshold):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(25)]

    def random_text(length):
        return " ".join(rng.choices(words, range(1, 26), k=length))

    templates = [
        LicenseTemplate(f"label{length}", random_text(length))
        for length in range(1, 14)
    ]
    rows = [(doc_id, random_text(rng.randrange(70))) for doc_id in range(80)]
    assert_matches_brute_force(
        documents(cramped_spark, rows), rows, templates, threshold
    )


def test_scans_edge_case_rows_and_all_templates(spark):
    wrapped = (t.text.upper().replace(" ", "\n# ", 2) for t in TEMPLATES)
    rows = make_edge_case_rows() + [
        (n, f"{prose(n, n)} {text}") for n, text in enumerate(wrapped)
    ]
    assert_matches_brute_force(
        with_clashing_columns(documents(spark, rows)), rows, TEMPLATES, 0.8
    )


def test_job_distinguishes_license_grants_from_mentions(spark, tmp_path):
    # These license notices are synthetic test data and grant no license.
    rows = [
        (1, "Released under the MIT License; naïve cc-by-nc CC_BY_NC"),
        (2, "the license is MIT, under which all rights are reserved"),
        (3, None),
        (4, "x Apache\nLicense, Version 2.0"),
        (5, "GNU Lesser General Public License"),
        (6, "CC BY-NC-SA 4.0"),
        (7, "CC BY 4.0; SPDX-License-Identifier: GPL-3.0-only"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    main(["license_scan", "--input", str(tmp_path), "--output", str(tmp_path / "scan")])
    assert set(to_multiset(spark.read.parquet(str(tmp_path / "scan")), "*")) == {
        (1, 12, 3, 1, 9, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
        (2, 10, 0, None, None, "", "all-rights-reserved,mit", 1.0),
        (3, 0, 0, None, None, "", "", 0.0),
        (4, 6, 1, 1, 1, "apache-2", "apache-2", 1.0),
        (5, 5, 0, None, None, "", "lgpl", 1.0),
        (6, 6, 1, 0, 0, "cc-by-nc", "cc-by-nc,cc-by-nc-sa", 1.0),
        (7, 11, 0, None, None, "", "cc-by,gpl", 1.0),
    }


def test_empty_input_returns_no_matches(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
