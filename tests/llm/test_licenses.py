import random
import re
from collections import Counter

import pytest

from rollbook.llm.licenses import scan_licenses, train_license_model
from rollbook.llm.queries import license_findings
from tests.llm.corpus import ODD_ROWS, make_documents, random_text
from tests.support.outputs import to_multiset

# Synthetic license notices and hard negatives, with wording that the classifier was not trained on.
HELD_OUT = {
    "Everything in this repository falls under the Apache License 2.0.": "apache",
    "Feel free to reuse it: MIT License applies.": "mit",
    "Shared with you under the GNU General Public License v3 or later.": "gpl",
    "The library is covered by the GNU Lesser General Public License.": "lgpl",
    "Photos are offered under CC BY-SA 3.0.": "cc-by-sa",
    "Content on this site: CC BY-NC 4.0": "cc-by-nc",
    "(c) 2031 Example Ltd. All rights reserved.": "proprietary",
    "Redistribution and use in source and binary forms, with or without modification, are permitted if": "bsd",
    "This work is licensed under the Frobnicator Community License, version 2.": "unknown",
    "Released under the Sleepy Otter License.": "unknown",
    "The general spoke to the public about his work.": "none",
    "Wir fahren mit dem Rad.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return train_license_model(
        make_documents(
            spark,
            [
                *((None, f"the {random_text(rng, 30)} of a") for _ in range(500)),
                *ODD_ROWS,
            ],
        )
    )


def test_classifies_unseen_wording_and_marks_other_licenses_unknown(spark, model):
    results = scan_licenses(
        make_documents(spark, list(enumerate(HELD_OUT))), model
    ).collect()
    assert dict(zip(HELD_OUT, (row.license for row in results))) == HELD_OUT
    assert all(
        0.5 <= finding.probability <= 1 for row in results for finding in row.findings
    )


def test_scans_every_paragraph_of_long_text_and_requires_template_match(spark, model):
    body = "\n".join(random_text(random.Random(seed), 12) for seed in range(10_000))
    text = f"Released under the MIT License.\n{body}\nLicensed under the Mozilla Public License"
    docs = make_documents(spark, [(1, text)])
    (row,) = scan_licenses(docs, model).collect()
    assert [
        (finding.paragraph, finding.family, finding.confirmed)
        for finding in row.findings
    ] == [
        (0, "mit", True),
        (10_001, "mpl", True),
    ]
    assert row.families == ["mit", "mpl"]
    (unconfirmed,) = scan_licenses(docs, model, min_match=1.1).collect()
    assert (unconfirmed.license, unconfirmed.families) == ("unknown", [])


def test_edge_case_rows_and_empty_tables(spark, model):
    scanned = to_multiset(
        scan_licenses(make_documents(spark, ODD_ROWS), model), "doc_id", "license"
    )
    assert scanned == Counter((doc_id, "none") for doc_id, _ in ODD_ROWS)
    empty = make_documents(spark, [])
    assert scan_licenses(empty, train_license_model(empty)).collect() == []


def test_license_findings_agree_with_keyword_search(spark, large_sample_dir):
    family_by_keyword = {
        "Apache License": "apache",
        "MIT License": "mit",
        "GNU General": "gpl",
        "CC BY-NC": "cc-by-nc",
    }
    family_by_keyword["All rights reserved"] = "proprietary"
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    results = license_findings(spark, large_sample_dir).join(docs, "doc_id").collect()
    expected = [
        sorted(
            {
                family_by_keyword[keyword]
                for keyword in re.findall("|".join(family_by_keyword), row.text)
            }
        )
        for row in results
    ]
    mismatches = sum(
        row.families != families for row, families in zip(results, expected)
    )
    assert mismatches <= 0.02 * sum(map(bool, expected))
    assert sum(row.license == "unknown" for row in results) <= 0.002 * len(results)
