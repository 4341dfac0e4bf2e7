"""Whole license texts under the copyright lines that projects put above them."""

from __future__ import annotations

import re
from importlib.resources import files

from wayfare.llm import licenses

HEADERS = ["Copyright OpenJS Foundation and other contributors", "Copyright Acme Inc. 2015\nAll rights reserved.", "Copyright (c) 2011, The Authors"]


def test_whole_texts_are_found_under_any_copyright_line(spark):
    texts = {spdx: found[0] for spdx, found in licenses.KNOWN_TEXTS.items() if spdx != "Apache-2.0"}
    texts |= {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("wayfare.llm").joinpath("license_texts").iterdir()}
    assert {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "MPL-2.0", "GPL-2.0", "GPL-3.0", "CC0-1.0"} <= set(texts)
    rows = [(f"{spdx} {k}", f"{header}\n\n{text}") for spdx, text in texts.items() for k, header in enumerate(HEADERS)]
    # Wrapped so that lines start with the word wherever a sentence has it.
    sentence = r"(?<!name of) (?=copyright (?:holder|owner|notice|license|law|statement))"
    rows += [(f"{spdx} wrapped", re.sub(sentence, "\n", text, flags=re.IGNORECASE)) for spdx, text in texts.items()]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string"), licenses.known_licenses(spark))
    assert {(r.doc_id, r.license_id) for r in found.where("whole_text").collect()} == {(k, k.split()[0]) for k, _ in rows}
