"""Tests for license detection. All files, authors and custom license terms are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from hailyard.llm.license_templates import ALL_RIGHTS_RESERVED, LICENSE_TEXTS
from hailyard.llm.licenses import UNRECOGNISED, scan_licenses
from tests.compare import collect_by_key, values
from tests.llm.corpus import random_text, table, with_clashing_columns

FILES_SCHEMA = "doc_id bigint, path string, text string"


def make_license_comment(text):
    return "\n".join(
        f" * {line}" for line in f"Copyright 2019 Jo Example\n\n{text}".split("\n")
    )


def test_detects_license_headers_anywhere_in_text(spark):
    body = random_text(Random(19), 100_000)
    cases = [
        *(
            (f"/*\n{make_license_comment(text)}\n */\nint main;", spdx)
            for spdx, text in LICENSE_TEXTS.items()
        ),
        (f"{body}\nReleased under the MIT License.\n{body}", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("# SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
        (
            "All rights reserved.\nLicensed under the Apache License, Version 2.0.",
            "Apache-2.0",
        ),
        ("A poem.\nAll rights reserved.", ALL_RIGHTS_RESERVED),
        ("She lost her driving licence in the rain.", None),
        ("", None),
        (None, None),
    ]
    files_df = table(
        spark,
        FILES_SCHEMA,
        [(doc_id, f"{doc_id}.txt", text) for doc_id, (text, _) in enumerate(cases)],
    )
    assert collect_by_key(scan_licenses(files_df), "doc_id", "license") == {
        doc_id: spdx for doc_id, (_, spdx) in enumerate(cases)
    }


def test_files_inherit_from_nearest_ancestor_license_file(spark, as_if_large):
    cases = [
        ("LICENSE", LICENSE_TEXTS["MIT"], "MIT", None),
        ("main.c", "code", "MIT", "LICENSE"),
        ("main.c", "code", "MIT", "LICENSE"),
        ("lib/COPYING.txt", LICENSE_TEXTS["GPL-2.0"], "GPL-2.0", None),
        ("/lib/./deep//er/x.c", None, "GPL-2.0", "lib/COPYING.txt"),
        ("lib/own.c", "// Licensed under the ISC License.", "ISC", None),
        ("library/x.c", "", "MIT", "LICENSE"),
        ("library/license.py", "code", "MIT", "LICENSE"),
        ("odd/licence", "Feed my cat first.", UNRECOGNISED, None),
        ("odd/x.c", "code", UNRECOGNISED, "odd/licence"),
        ("void/LICENSE", None, UNRECOGNISED, None),
        ("two/LICENSE-MIT", LICENSE_TEXTS["MIT"], "MIT", None),
        ("two/LICENSE-APACHE-2.0", LICENSE_TEXTS["Apache-2.0"], "Apache-2.0", None),
        *(
            (f"two/{i}.c", "code", "Apache-2.0", "two/LICENSE-APACHE-2.0")
            for i in range(50)
        ),
        (None, "code", None, None),
        ("", "code", "MIT", "LICENSE"),
    ]
    files_df = with_clashing_columns(
        table(spark, FILES_SCHEMA, [(None, path, text) for path, text, _, _ in cases])
    )
    actual = values(scan_licenses(files_df), "path", "license", "inherited_from")
    assert Counter(actual) == Counter(
        (path, spdx, inherited_from) for path, _, spdx, inherited_from in cases
    )


def test_similarity_matches_tf_idf_cosine_similarity(spark):
    texts = [
        "free license for all",
        "closed license",
        "free free license for some",
        "license for none",
    ]
    doc_term_counts = [
        Counter([*words, *pairwise(words)])
        for words in (re.findall(r"\w+", text) for text in texts)
    ]

    def compute_tf_idf(term_counts):
        idf = {
            term: 1
            + math.log(5 / (1 + sum(term in counts for counts in doc_term_counts)))
            for term in term_counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in term_counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vector, *_ = vectors = list(map(compute_tf_idf, doc_term_counts))
    expected = {
        doc_id: sum(
            weight * template_vector.get(term, 0)
            for term, weight in vectors[doc_id].items()
        )
        for doc_id in (2, 3)
    }
    files_df = table(
        spark, FILES_SCHEMA, [(doc_id, "x", texts[doc_id]) for doc_id in (2, 3)]
    )
    result_df = scan_licenses(
        files_df, [("Free", texts[0]), ("Closed", texts[1])], min_similarity=0.1
    )
    assert collect_by_key(
        result_df.filter("license = 'Free'"), "doc_id", "similarity"
    ) == pytest.approx(expected)


def test_empty_input_returns_no_rows(spark):
    assert values(scan_licenses(table(spark, FILES_SCHEMA, []))) == []
