import itertools
import re

import pytest

from arcmatch.llm import queries
from arcmatch.llm.license_templates import FAMILIES, LicenseFamily
from arcmatch.llm.licenses import scan_licenses, train_license_model
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import assert_same_rows, create_df

pytestmark = pytest.mark.concurrent

# Synthetic license statements whose wording does not appear in the training data.
HELD_OUT_CASES = {
    "Our code is made available to everyone under the MIT licence, as always.": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this"
    " software and associated documentation files (the “Software”),\n# to deal in the Software"
    " without restriction, including the rights to use it.": "MIT",
    "Distributed under Apache License 2.0, see NOTICE.": "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You may share it under the GNU General Public License v2 or later.": "GPL",
    "The library falls under the GNU Lesser General Public License 2.1.": "LGPL",
    "Server code: GNU Affero General Public License.": "AGPL",
    "Subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo by a reader (CC BY 2.0).": "CC-BY",
    "Wiki content is shared as CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Slides: CC BY-NC-SA 4.0.": "CC-BY-NC",
    "Creative Commons Attribution-NoDerivatives applies here.": "CC-BY-ND",
    "The data set is offered as CC0 1.0 Universal.": "public-domain",
    "© 2020 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "He got a license to fish after leaving MIT.": "unknown",
    "All seats are reserved, and the public has rights.": "unknown",
    "Licensed under the Frobnitz Community License, version 3.": "unknown",
    "The general public may license this work.": "unknown",
}

# Synthetic paragraphs that mention multiple licenses, or one whose name contains another's.
MULTI_LICENSE_CASES = {
    "Licensed under the MIT License or the Apache License, at your option.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
    "Code is released under the BSD-3-Clause license and the text under CC BY-SA 4.0, tools under"
    " the GNU General Public License.": ["BSD", "CC-BY-SA", "GPL"],
    "Choose the GNU General Public License or GNU Lesser General Public License.": [
        "GPL",
        "LGPL",
    ],
    "See the GNU Lesser General Public License. " * 20_000: ["LGPL"],
    "Creative Commons Attribution-NonCommercial-ShareAlike": ["CC-BY-NC"],
}

# Synthetic paragraphs that negate a license, or contain a negation that does not apply to it.
NEGATED_CASES = {
    "This file is not licensed under the MIT License.": [],
    "The data ISN’T RELEASED UNDER\nCC BY-SA 4.0 or the Apache License": [],
    "It is no longer available under the MIT License but under the Apache License.": [
        "Apache"
    ],
    "Icons are not covered by the GNU GPL. All rights reserved.": ["proprietary"],
    "Code: MIT License; the logo is not covered by the MIT License.": ["MIT"],
    "It is not distributed under any terms other than the BSD License.": ["BSD"],
    "This is not a toy and is released under the MIT License.": ["MIT"],
}

# Synthetic notices with short or unversioned names, plus unrelated sentences with the same words.
SHORT_NOTICE_CASES = {
    "License: MIT": ["MIT"],
    "Licensed under MIT.": ["MIT"],
    "A small MIT-licensed parser.": ["MIT"],
    '"license": "ISC",': ["ISC"],
    "Released under BSD.": ["BSD"],
    "Licensed under Apache 2.": ["Apache"],
    "Licensed under GPL v2.": ["GPL"],
    "The plugin is released under the GPL.": ["GPL"],
    "Licensed under LGPL v2.1.": ["LGPL"],
    "Licensed under the GNU Lesser GPL v2.": ["LGPL"],
    "Licence: AGPL": ["AGPL"],
    "CC BY-SA 2.5": ["CC-BY-SA"],
    "CC BY-SA": ["CC-BY-SA"],
    "Photo by a reader, CC BY.": ["CC-BY"],
    "Slides: CC BY-NC-ND": ["CC-BY-NC"],
    "License: CC0": ["public-domain"],
    "This file is not licensed under MIT.": [],
    "He worked under MIT professors for a year.": [],
    "I was put on cc by mistake.": [],
    "MIT licensed the patent to a startup.": [],
    "Released under the BSD License. MIT researchers wrote it.": ["BSD"],
    "Written at MIT and licensed under the Apache License.": ["Apache"],
}

INPUT_LICENSE_LINES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "MIT License": "MIT",
    "CC BY-NC": "CC-BY-NC",
    "Apache License": "Apache",
}


def test_detects_held_out_statements_at_end_of_long_documents(spark):
    prefix = generate_text(4, 8000) + "é\n\n"
    rows = [
        (doc_id, prefix + statement, None)
        for doc_id, statement in enumerate(HELD_OUT_CASES)
    ]
    model = train_license_model(documents(spark))
    results = scan_licenses(documents(spark, rows), model).orderBy("doc_id").collect()
    assert dict(zip(HELD_OUT_CASES, (row.license for row in results))) == HELD_OUT_CASES
    for (_, text, _), row in zip(rows, results):
        assert [(finding.start, finding.end) for finding in row.findings] in (
            [],
            [(len(prefix), len(text))],
        )
        assert row.license == "unknown" or 0.5 <= row.probability < 1


def test_reports_each_license_family_once_per_paragraph(spark):
    expected = dict(MULTI_LICENSE_CASES)
    for name, family in FAMILIES.items():
        expected |= {template: [name] for template in (*family.names, *family.notices)}
    for pair in itertools.permutations(FAMILIES, 2):
        first, second = (FAMILIES[name].names[0] for name in pair)
        expected[f"Offered under the {first} or else the {second}."] = sorted(pair)
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(expected)]
    )
    rows = (
        scan_licenses(docs_df, train_license_model(documents(spark)))
        .orderBy("doc_id")
        .collect()
    )
    assert (
        dict(
            zip(
                expected, ([finding.family for finding in row.findings] for row in rows)
            )
        )
        == expected
    )


def test_excludes_only_negated_licenses(spark):
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(NEGATED_CASES)]
    )
    rows = (
        scan_licenses(docs_df, train_license_model(documents(spark)))
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(NEGATED_CASES, (row.families for row in rows))) == NEGATED_CASES


def test_detects_short_and_unversioned_names_without_false_positives(spark):
    docs_df = documents(
        spark, [(doc_id, text, None) for doc_id, text in enumerate(SHORT_NOTICE_CASES)]
    )
    input_df = spark.read.parquet(f"{corpus.get_data_dir()}/documents.parquet")
    for background_df in (documents(spark), input_df):
        rows = (
            scan_licenses(docs_df, train_license_model(background_df))
            .orderBy("doc_id")
            .collect()
        )
        assert (
            dict(zip(SHORT_NOTICE_CASES, (row.families for row in rows)))
            == SHORT_NOTICE_CASES
        )


def test_prediction_requires_template_match(spark):
    model = train_license_model(documents(spark, []))
    # Deliberately scramble the word order of a license notice.
    scrambled = " ".join(sorted(FAMILIES["MIT"].notices[1].split()))
    text = f"hereby granted, free of charge, to any person {scrambled}"
    docs_df = documents(spark, [(1, text, None)])
    assert scan_licenses(docs_df, model, min_similarity=0).first().license == "MIT"
    assert scan_licenses(docs_df, model).first().license == "unknown"


def test_supports_custom_families_and_labeled_paragraphs(spark):
    families = {
        "house": LicenseFamily(("House Rules Agreement",)),
        "MIT": FAMILIES["MIT"],
    }
    labels = [
        ("bound by our House Rules Agreement", "house"),
        ("plain", None),
        (None, "MIT"),
    ]
    labeled_df = create_df(spark, labels, "text STRING, family STRING")
    model = train_license_model(documents(spark), labeled_df, families)
    docs_df = documents(
        spark, [(1, "MIT License.\nHouse Rules Agreement.\nMIT License", None)]
    )
    row = scan_licenses(docs_df, model).first()
    assert row.families == ["MIT", "house"] and len(row.findings) == 3


def test_finds_no_licenses_in_edge_case_or_empty_input(spark):
    model = train_license_model(documents(spark))
    expected = [(doc_id, "unknown", None, [], []) for doc_id, *_ in EDGE_CASE_DOCUMENTS]
    assert_same_rows(scan_licenses(documents(spark), model), expected)
    assert scan_licenses(documents(spark, []), model).collect() == []


def test_report_matches_license_lines_in_input_documents(spark):
    def extract_families(text):
        return sorted(
            {
                INPUT_LICENSE_LINES[line]
                for line in re.findall("|".join(INPUT_LICENSE_LINES), text)
            }
        )

    expected = [
        (row["doc_id"], extract_families(row["text"]))
        for row in corpus.read_input_rows("documents")
    ]
    report_df = queries.document_licenses(spark, corpus.get_data_dir())
    assert_same_rows(report_df.select("doc_id", "families"), expected)
