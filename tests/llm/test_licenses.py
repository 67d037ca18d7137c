import textwrap

from candela.llm.licenses import BSD, WORDINGS, closest_wording, license_notices, license_report, wordings_in
from helpers import collected, frame


def test_every_wording_is_found_in_other_text():
    for name, wordings in WORDINGS.items():
        for text in wordings:
            found, reduction, missing, extra = closest_wording(f"Some words before it. {text} And after.")
            assert (found, missing, extra) == (name, [], []) and reduction > 0


def test_every_wording_alone_in_a_document(spark):
    texts = [(name, text) for name, wordings in WORDINGS.items() for text in wordings]
    got = {}
    for r in collected(license_notices(frame(spark, enumerate(f"first line\n{t}\nlast line" for _, t in texts)))):
        got.setdefault(r["doc_id"], set()).add(r["license"])
    assert got == {k: {name} for k, (name, _) in enumerate(texts)}


def test_differences_in_wording():
    text = WORDINGS["MIT"][1].replace("free of charge", "gratis").replace("sublicense", "lend")
    name, _, missing, extra = closest_wording(text)
    assert name == "MIT" and missing == ["free", "of", "charge", "sublicense"] and extra == ["gratis", "lend"]
    assert closest_wording("Licensed under the Apache License, Version 1.1.") is None
    assert closest_wording("She renewed her fishing license in May.") is None


def names(text):
    return sorted(hit[0] for _, hit in wordings_in(text))


def test_all_wordings_of_a_block():
    assert names("Released under the MIT License.\nLicensed under the Apache License, Version 2.0.") == ["Apache-2.0", "MIT"]
    one_each = {name: texts[0] for name, texts in WORDINGS.items()}
    assert names("\n".join(one_each.values())) == sorted(one_each)
    assert names("Licensed under the MIT license and the Apache License, Version 2.0, at your option.") == ["Apache-2.0", "MIT"]


def test_other_phrasings():
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation, either version {} of the License, or (at your "
              "option) any later version.")
    assert names("Licensed under the MIT License") == ["MIT"]
    assert names(header.format("", 3)) == ["GPL-3.0"] and names(header.format("Lesser ", 3)) == ["LGPL-3.0"]
    assert names(header.format("", 2)) == ["GPL-2.0"] and names(header.format("Lesser ", 2)) == []
    assert names(BSD) == names(BSD.replace("1. ", "* ").replace("2. ", "* ")) == ["BSD-2-Clause"]
    assert names(WORDINGS["BSD-3-Clause"][0].replace("the copyright holder", "Example Inc.")) == ["BSD-3-Clause"]
    assert names("Copyright 2020 Example Inc. All rights reserved.") == ["LicenseRef-All-Rights-Reserved"]
    assert names("At MIT she needed a driving license.") == []


def test_wordings_across_parts(spark):
    # Made-up documents: a license text at many distances from the start of a long line.
    docs = [(n, "word " * n + WORDINGS["BSD-3-Clause"][0] + " word" * 900) for n in range(0, 900, 35)]
    got = [(r["doc_id"], r["license"], r["missing"]) for r in collected(license_notices(frame(spark, docs)))]
    assert sorted(got) == [(n, "BSD-3-Clause", []) for n, _ in docs]


def test_blocks_of_lines(spark):
    # Made-up documents around real notices.
    wrapped = textwrap.fill(WORDINGS["MIT"][1], 72)
    docs = [(1, "a\nReleased under the MIT License.\nb"), (2, None), (3, ""), (4, "copyright\n" * 2000), (None, "Licensed under CC BY 4.0."),
            (5, "x\n\n" + wrapped + "\ny"), (6, "Licensed under CC BY 4.0.\n" + "a\n" * 19 + "Licensed under CC BY-NC 4.0."),
            (7, "word " * 2000 + "Licensed under CC BY 4.0. " + "word " * 2000)]
    got = [(r["doc_id"], r["first_line"], r["license"]) for r in collected(license_notices(frame(spark, docs)))]
    assert sorted(got, key=str) == sorted([(1, 1, "MIT"), (None, 0, "CC-BY-4.0"), (5, 0, "MIT"), (6, 0, "CC-BY-4.0"),
                                           (6, 20, "CC-BY-NC-4.0"), (7, 0, "CC-BY-4.0")], key=str)
    assert license_notices(frame(spark, [])).count() == 0


def test_documents_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    short = {text: name for name, texts in WORDINGS.items() for text in texts if len(text) < 90}
    want = {(r.doc_id, name) for r in docs.collect() for text, name in short.items() if text in (r.text or "").split("\n")}
    assert want == {(r.doc_id, r.license) for r in license_report(spark, f"{data_root}/sf0.01").collect()} and want
