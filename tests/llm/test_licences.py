"""Tests for the licence scan on unseen notices. Projects and copyright holders are fictional."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.licence_model import LicenceModel, extract_ngrams, standard_model
from rollbook.llm.licence_texts import FAMILIES, LicenceFamily
from rollbook.llm.licences import scan_licences
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    generate_prose,
    read_texts_by_id,
)

NOTICES = {
    "Frobnik is licensed under the terms of the MIT license.": "MIT",
    "# SPDX-License-Identifier: Apache-2.0": "Apache",
    "This library is distributed under the\nBSD 3-Clause licence": "BSD",
    "Our tool is released under the GNU GPL, see COPYING.": "GPL",
    "The code is under the GNU Lesser General Public License version 3": "LGPL",
    "The server is licensed under the GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "These files are subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photos licensed under CC BY 4.0": "CC-BY",
    "Content is available under CC BY-SA 4.0 unless otherwise noted.": "CC-BY-SA",
    "Slides licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "CC-BY-NC",
    "The data set is released under CC0.": "public-domain",
    "© 2020 Frobnik Ltd. All Rights Reserved.": "proprietary",
    "Licensed under the Zlib license.": "unknown",
    "Licensed under the Frobnik Public License.": "unknown",
    "They went to MIT, and later lost their driving license.": "unknown",
    "The tribe reserved all their rights.": "unknown",
    "The general public was not told about version 3 of the plan.": "unknown",
    "Apache Spark 2.0 was released in 2016.": "unknown",
    "": "unknown",
    None: "unknown",
}


def test_classifies_unseen_notices_and_ignores_similar_prose(spark):
    scanned_df = scan_licences(spark.createDataFrame(zip(NOTICES), "text string"))
    assert_rows(scanned_df.select("text", "licence"), list(NOTICES.items()))
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|Join|from_json", get_physical_plan(scanned_df)
    )


def test_spark_probabilities_match_model_for_all_templates(spark):
    model = standard_model()
    family_by_template = {
        text: name for name, family in FAMILIES.items() for text in family.paragraphs
    }
    for row in scan_licences(documents(spark, list(family_by_template))).collect():
        (finding,) = row.findings
        weights = [
            model.weights[ngram]
            for ngram in extract_ngrams(row.text)
            if ngram in model.weights
        ]
        odds = np.exp(np.sum([model.biases, *weights], axis=0))
        assert (finding.family, finding.similarity) == (family_by_template[row.text], 1)
        assert finding.probability == pytest.approx(odds.max() / (1 + odds.sum()))


def test_model_is_sparse_and_defaults_to_unknown():
    model = standard_model()
    assert np.count_nonzero(list(model.weights.values())) < 0.2 * len(
        model.weights
    ) * len(FAMILIES)
    assert np.exp(model.biases).sum() < 0.01


def test_reports_confirmed_and_unconfirmed_findings_per_paragraph(spark):
    fragment = "Redistribution and use in source and binary forms, with or without."
    body = generate_prose(Random(0), 90_000)
    text = (
        f"{fragment}\n{body}\nAll rights reserved.\n\nReleased under the ISC License."
    )
    docs_df = documents(spark, [{"doc_id": None, "text": text}] * 2)
    name_collision_df = docs_df.withColumns({"licences": F.lit(1), "found": F.lit(2)})
    first, second = scan_licences(name_collision_df).collect()
    assert first == second and (first.licences, first.found) == (
        ["ISC", "proprietary"],
        2,
    )
    findings = [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in first.findings
    ]
    assert findings == [(0, "BSD", False), (2, "proprietary", True), (4, "ISC", True)]


def test_supports_custom_licence_families_and_empty_input(spark):
    model = LicenceModel.train(
        {"MIT": FAMILIES["MIT"], "Zlib": LicenceFamily(("Zlib License",))}
    )
    scanned_df = scan_licences(
        documents(spark, ["Licensed under the Zlib license."]), model
    )
    assert_rows(scanned_df.select("licence"), [("Zlib",)])
    assert_rows(scan_licences(documents(spark, []), model), [])


def test_query_detects_licences_in_sample_data(spark, sample_dir):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in read_texts_by_id(sample_dir).items()
    ]
    assert_rows(
        queries.licence_scan(spark, sample_dir).select("doc_id", "licences"), expected
    )
