from aerostat.llm.licences import KNOWN_LICENCES, find_licences, full_texts, known_licences
from tests.llm.texts import prose, table, with_odd_rows


def test_whole_texts_in_other_spelling(spark):
    mit = KNOWN_LICENCES[1][1]
    texts = [
        "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace(", ", " ,\n"),
        prose(1, 30) + "\n\n" + mit.replace("MIT License\n", "MIT Licence\nCopyright 2021 A. Person\n") + "\n\n" + prose(2, 30),
        prose(3, 9) + "\nLicensed under the  MIT Licence\n" + prose(4, 9),
        "We talked about whether code is licensed under the MIT License or not.",
    ]
    found = {(r.doc_id, r.unit, r.licence) for r in find_licences(with_odd_rows(spark, table(spark, texts)), known_licences(spark)).collect()}
    assert (0, "document", "MIT") in found and (1, "block", "MIT") in found and (2, "line", "MIT") in found
    assert not {x for x in found if x[0] not in (0, 1, 2)}


def test_complete_texts_of_long_licences(spark):
    longest = {name: text for name, text in sorted(full_texts(), key=lambda x: len(x[1]))}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(longest)
    names = sorted(longest)
    texts = ["Copyright (c) 2020 Some Body\nAll rights reserved.\n\n" + longest[name].upper().replace("\n", "\n  ") for name in names]
    texts += [longest["GPL-3.0"][:9000], longest["Apache-2.0"].partition("END OF TERMS")[0]]
    found = {r.doc_id: r.licence for r in find_licences(table(spark, texts), known_licences(spark)).filter("unit = 'document'").collect()}
    assert found == dict(enumerate(names)) | {len(names) + 1: "Apache-2.0"}


def test_empty_table(spark):
    assert find_licences(table(spark, ["a"]).limit(0), known_licences(spark)).count() == 0
