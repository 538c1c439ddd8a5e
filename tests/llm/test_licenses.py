"""Test licence matching against a reference TF-IDF implementation, and inheritance on a small directory tree."""

from __future__ import annotations

import math
import random
import textwrap
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from lakelevel.llm import queries
from lakelevel.llm.license_templates import (
    PROPRIETARY,
    UNKNOWN,
    standard_templates,
    load_templates,
)
from lakelevel.llm.licenses import scan_licenses
from tests.llm.conftest import EDGE_CASE_ROWS, generate_text
from tests.support import to_multiset, get_final_plan, collect_rows

FILE_SCHEMA = "doc_id long, path string, text string"

APACHE_HEADER = """/*
 * Copyright 2020 Some Company. All rights reserved.
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 */
class A {}"""
MIT_FILE = """Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies."""

FILE_TREE = [
    ("a/LICENSE", MIT_FILE, "MIT", None),
    ("a/main.c", "int main;", "MIT", "a"),
    ("a/src/deep/x.c", None, "MIT", "a"),
    ("a/src/A.java", APACHE_HEADER, "Apache-2.0", None),
    (
        "a/vendor/COPYING.txt",
        "GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991\n\n" + generate_text(1, 300),
        "GPL-2.0",
        None,
    ),
    ("a/vendor/lib/y.c", "", "GPL-2.0", "a/vendor"),
    ("a/vendors/z.c", "", "MIT", "a"),
    (
        "a/docs/LICENSE.md",
        "Proprietary and confidential. No copying is allowed.",
        UNKNOWN,
        None,
    ),
    ("a/docs/guide/index.md", "Read me.", UNKNOWN, "a/docs"),
    ("a/tools/license.py", "import os", "MIT", "a"),
    ("a/both/LICENSE-MIT", MIT_FILE, "MIT", None),
    ("a/both/LICENSE-APACHE", APACHE_HEADER, "Apache-2.0", None),
    ("a/both/lib.rs", "fn main() {}", "Apache-2.0 AND MIT", "a/both"),
    ("a/art.txt", "SPDX-License-Identifier: CC-BY-NC-ND-4.0", "CC-BY-NC-ND-4.0", None),
    ("a/old.txt", "Licensed under the Apache License, Version 1.1", UNKNOWN, None),
    ("a/strict.txt", "Licensed under the MIT License, non-commercial", UNKNOWN, None),
    ("b/main.c", "He lost his driving licence under odd circumstances.", None, None),
    (
        "b/1.txt",
        generate_text(2, 20_000)
        + "\nThis work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        None,
    ),
    (
        "b/2.txt",
        "Licensed under CC BY-NC 4.0.\n" + generate_text(3, 50),
        "CC-BY-NC-4.0",
        None,
    ),
    ("b/3.txt", "Released under the MIT License.\nAll rights reserved.", "MIT", None),
    ("b/4.txt", "ALL RIGHTS RESERVED.", PROPRIETARY, None),
    (
        "b/5.py",
        "# SPDX-License-Identifier: BSD-3-Clause\n" + "# and so on\n" * 20_000,
        "BSD-3-Clause",
        None,
    ),
    ("LICENSE", "Licensed under the Apache License, Version 2.0.", "Apache-2.0", None),
    (None, "nothing", None, None),
]


def test_files_use_own_license_or_inherit_from_nearest_ancestor(spark, frame):
    files_df = frame([(1, path, text) for path, text, *_ in FILE_TREE * 2], FILE_SCHEMA)
    result_df = scan_licenses(files_df, standard_templates(spark)).select(
        "path", "license", "inherited_from"
    )
    assert to_multiset(result_df) == to_multiset(
        (path, *expected) for path, _, *expected in FILE_TREE * 2
    )


def test_detects_wrapped_headers_without_line_comment_markers(spark, frame):
    templates_df = standard_templates(spark)
    mit, bsd = (
        " ".join(
            max(
                templates_df.where(col("license") == name)
                .toArrow()["text"]
                .to_pylist(),
                key=len,
            ).split()
        )
        for name in ("MIT", "BSD-3-Clause")
    )
    clauses = bsd.replace(": ", ":\n").replace(". ", ".\n").splitlines()
    headers = {
        "MIT": textwrap.fill(mit, 60),
        "BSD-3-Clause": "\n\n".join(textwrap.fill(clause, 60) for clause in clauses),
    }
    header_formats = {
        "py": '"""\n{}\n"""\n',
        "c": "/*\n{}\n*/\n",
        "txt": "Notes\n\n{}\n\n",
    }
    files = [
        (f"r/{name}.{extension}", fmt.format(header) + generate_text(4, 300), name)
        for name, header in headers.items()
        for extension, fmt in header_formats.items()
    ] + [("r/LICENSE", APACHE_HEADER, "Apache-2.0")]
    result_df = scan_licenses(
        frame([(1, path, text) for path, text, _ in files], FILE_SCHEMA), templates_df
    )
    assert to_multiset(
        result_df.select("path", "license", "inherited_from")
    ) == to_multiset((path, name, None) for path, _, name in files)


def compute_reference_scan(files, templates, threshold):
    """Yield the expected scan result per file, assuming single-line files with no version or restriction terms."""

    def count_terms(text):
        words = text.split()
        return Counter(words + [" ".join(pair) for pair in zip(words, words[1:])])

    def compute_tfidf(text):
        n_licenses = len({name for name, _ in templates})
        doc_freq = {
            term: len({name for name, body in templates if term in count_terms(body)})
            or 1
            for term in count_terms(text)
        }
        idf = {
            term: math.log((1 + n_licenses) / (1 + n)) + 1
            for term, n in doc_freq.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    direct_licenses = {}
    template_vectors = [(name, compute_tfidf(body)) for name, body in templates]
    for path, text in files.items():
        file_vector, matches = compute_tfidf(text), []
        for name, template_vector in template_vectors:
            cosine = round(
                sum(
                    weight * template_vector.get(term, 0)
                    for term, weight in file_vector.items()
                ),
                9,
            )
            if cosine >= threshold and (
                len(template_vector) == 1
                or any(
                    " " in term for term in file_vector.keys() & template_vector.keys()
                )
            ):
                matches.append((-cosine, name))
        if matches or "LICENSE" in path:
            direct_licenses[path] = (
                (min(matches)[1], -min(matches)[0]) if matches else (UNKNOWN, None)
            )
    for path in files:
        directory, inherited = path, []
        while (
            path not in direct_licenses
            and not inherited
            and (directory := directory.rpartition("/")[0])
        ):
            inherited = [
                direct_licenses[other]
                for other in direct_licenses
                if other.startswith(f"{directory}/LICENSE")
            ]
        if inherited:
            similarity = min((score for _, score in inherited if score), default=None)
            yield path, (
                " AND ".join(sorted({name for name, _ in inherited})),
                pytest.approx(similarity),
                directory,
            )
        else:
            name, similarity = direct_licenses.get(path, (None, None))
            yield path, (name, pytest.approx(similarity), None)


@pytest.mark.parametrize("threshold", [0.2, 0.5])
def test_random_file_tree_matches_brute_force_scan(frame, threshold):
    rng = random.Random(0)
    templates = [
        (name, generate_text(i, 1 + i, 40)) for i, name in enumerate("ABCDEFAB")
    ]
    templates += [("Tied", templates[3][1]), ("Own", "proprietary and confidential")]
    files = {}
    for i in range(500):
        words = [
            word for word in rng.choice(templates)[1].split() if rng.random() < 0.7
        ] * rng.choice([1, 1, 3])
        path = "/".join(
            [
                *rng.choices("abc", k=rng.randint(1, 4)),
                rng.choice(["LICENSE", *"f" * 14]),
            ]
        )
        files[f"{path}.{i}"] = " ".join(
            [*words, generate_text(i, rng.choice([0, 1, 3, 9, 30]), 79)]
        ).strip()
    result_df = scan_licenses(
        frame([(1, *file) for file in files.items()], FILE_SCHEMA),
        frame([*templates, (None, "x"), ("C", None)], "license string, text string"),
        threshold,
    )
    assert {row[1]: row[2:] for row in collect_rows(result_df)} == dict(
        compute_reference_scan(files, templates, threshold)
    )
    assert "Python" not in get_final_plan(result_df)


SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
EXPECTED_SYSTEM_LICENSES = {
    "Apache-2.0": "Apache-2.0",
    "Artistic": UNKNOWN,
    "BSD": "BSD-3-Clause",
    "CC0-1.0": "CC0-1.0",
    "GFDL-1.2": UNKNOWN,
    "GFDL-1.3": UNKNOWN,
    "GPL-1": "GPL-1.0",
    "GPL-2": "GPL-2.0",
    "GPL-3": "GPL-3.0",
    "LGPL-2": "LGPL-2.0",
    "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0",
    "MPL-1.1": "MPL-1.1",
    "MPL-2.0": "MPL-2.0",
}


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(), reason="this system has no folder of licence texts"
)
def test_system_licenses_are_identified_correctly_or_marked_unknown(
    spark, frame, tmp_path
):
    files_df = frame(
        [
            (1, f"{name}/LICENSE", (SYSTEM_LICENSE_DIR / name).read_text())
            for name in EXPECTED_SYSTEM_LICENSES
        ],
        FILE_SCHEMA,
    )

    def detect_licenses(templates_df):
        return {
            row.path.partition("/")[0]: row.license
            for row in scan_licenses(files_df, templates_df).collect()
        }

    assert detect_licenses(standard_templates(spark)) == EXPECTED_SYSTEM_LICENSES
    (tmp_path / "GFDL-1.3.txt").write_text(
        (SYSTEM_LICENSE_DIR / "GFDL-1.3").read_text()
    )
    filtered_templates_df = standard_templates(spark).where(
        "license NOT IN ('GPL-1.0', 'LGPL-2.0', 'MPL-1.1')"
    )
    overrides = dict.fromkeys(["GPL-1", "LGPL-2", "MPL-1.1"], UNKNOWN) | {
        "GFDL-1.3": "GFDL-1.3"
    }
    assert (
        detect_licenses(
            filtered_templates_df.union(load_templates(spark, str(tmp_path)))
        )
        == EXPECTED_SYSTEM_LICENSES | overrides
    )


def test_detects_all_corpus_license_notices_without_false_positives(spark, data_dirs):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "All rights reserved.": PROPRIETARY,
    }
    docs_df = queries.read_table(spark, data_dirs["large"], "documents")
    texts = dict(collect_rows(docs_df.select("doc_id", "text")))
    for row in queries.detect_file_licenses(
        docs_df.withColumn("path", concat_ws("/", "source", "doc_id"))
    ).collect():
        text = texts.pop(row.doc_id)
        declared = {name for notice, name in notices.items() if notice in text}
        assert (
            row.license in declared
            if declared
            else row.license is None or "icense" in text.lower()
        )
    assert not texts


def test_edge_case_rows_and_empty_input(spark, frame, odd_docs):
    result_df = scan_licenses(
        odd_docs.withColumn("path", lit("r//f")),
        frame([], "license string, text string"),
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, "r//f", None, None, None) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licenses(frame([], FILE_SCHEMA), standard_templates(spark)).count() == 0
