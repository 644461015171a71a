from farebox.llm.licenses import find_licenses


def names(spark, texts):
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return {(r["doc_id"], r["license"]) for r in found}


def test_no_other_version_is_reported(spark):
    assert not names(spark, [
        "This work is licensed under a Creative Commons Attribution 3.0 International License.",
        "This work is licensed under the GNU General Public License, version 1.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1.",
        "This project is not licensed under the MIT License.",
        "See the notes. It is not licensed under the Apache License, Version 2.0. Ask first."])


def test_right_versions_are_reported_alone_and_among_other_words(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 2.0.": "GPL-2.0",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        "This work is licensed under the GNU Lesser General Public License, version 2.": "LGPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    alone = list(notices)
    among = [f"Copyright 2020 by the authors, who thank all readers. {text} More about this is said below." for text in alone]
    expected = [*notices.values(), *notices.values()]
    assert names(spark, alone + among) == set(enumerate(expected))
