"""License scans: look up canonical digests of whole texts and of single lines among known licenses.

Two texts that differ in case, punctuation, white space, copyright lines or
equivalent spellings have one canonical form, so one hash join finds every copy
of a license or notice, however many are known.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.sources.tables import table_path

# Spellings that license texts use for the same word, and the one that stands for both.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenc": "licens",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "favour": "favor",
    "honour": "honor",
    "judgement": "judgment",
    "https": "http",
}
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _bsd(clauses: int) -> list[str]:
    """The license as it is commonly written: with a title or not, with numbers or bullets, for a holder or owner."""
    text = _BSD if clauses == 3 else _BSD[: _BSD.index("3. Neither")] + _BSD[_BSD.index("THIS SOFTWARE IS") :]
    numbered = [text, text.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"), text.replace("COPYRIGHT HOLDER OR", "COPYRIGHT HOLDERS OR")]
    plain = [x.replace("\n1. ", "\n* ").replace("\n2. ", "\n* ").replace("\n3. ", "\n* ") for x in numbered]
    return [title + x for title in ("", f"BSD {clauses}-Clause License\n") for x in numbered + plain]


# License texts and notice lines by SPDX identifier; longer texts are files in license_texts.
KNOWN_TEXTS = {
    "MIT": [_MIT, "MIT License\n" + _MIT],
    "ISC": [_ISC, "ISC License\n" + _ISC],
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License").'],
    "BSD-2-Clause": _bsd(2),
    "BSD-3-Clause": _bsd(3),
}
TERMS_END = "END OF TERMS AND CONDITIONS"
# Words that follow "copyright" in the sentences of licenses, where a line may start with it; any other names a holder.
PROSE_AFTER_COPYRIGHT = (
    "also|and|are|as|disclaimers?|doctrines|for|holders?|if|in|including|interests?|is|laws?|licen[cs]es?|notices?|on|or|"
    "owners?|ownership|permissions?|protection|resulting|rights?|statements?|status|the software|to|treaty|under"
)
# Names that stand in notice lines, by SPDX identifier.
NOTICE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
NOTICE_FORMS = ["Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}"]


def canonical(text: Column) -> Column:
    """The form that equivalent texts share: letters and digits alone, without copyright lines and spelling variants.

    Line breaks stay, so that the form of a line is the line of the form.  As
    spaces go, so does the difference between "sub-license" and "sublicense".
    """
    out = F.lower(text)
    notice = F.contains(out, F.lit("copyright")) | F.contains(out, F.lit("(c)")) | F.contains(out, F.lit("©"))
    holder = rf"copyright(?=[\x20\t:(©\[])(?![^a-z0-9\n]*+(?:(?:{PROSE_AFTER_COPYRIGHT})\b|\n|$))"
    pattern = rf"(?m)^[^a-z0-9©\n]*(?:{holder}|©|\(c\)\s*(?:©|by\b|[0-9]{{4}})).*$"
    out = F.when(notice, F.regexp_replace(out, pattern, "")).otherwise(out)
    reserved = r"(?m)^[^a-z0-9\n]*+all rights reserved[^a-z0-9\n]*$"
    out = F.when(F.contains(out, F.lit("all rights reserved")), F.regexp_replace(out, reserved, "")).otherwise(out)
    out = F.regexp_replace(out, r"[^a-z0-9\n\x{A1}-\x{10FFFF}]+", "")
    for one, other in EQUIVALENT_SPELLINGS.items():
        out = F.replace(out, F.lit(one), F.lit(other))
    return out


def known_licenses(spark: SparkSession) -> DataFrame:
    """Built-in table of license texts and notice lines: ``license_id``, ``text``."""
    notices = [
        (spdx, form.format(article + name))
        for spdx, names in NOTICE_NAMES.items()
        for name in names
        for form in NOTICE_FORMS
        for article in ("", "the ")
    ]
    texts = [(spdx, text) for spdx, found in KNOWN_TEXTS.items() for text in found]
    for file in files("wayfare.llm").joinpath("license_texts").iterdir():
        text = file.read_text("utf-8")
        texts.append((file.name.removesuffix(".txt"), text))
        if TERMS_END in text:  # instructions for use follow, which many copies leave out
            texts.append((file.name.removesuffix(".txt"), text[: text.index(TERMS_END) + len(TERMS_END)]))
    return spark.createDataFrame(texts + notices, "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licenses of documents: ``doc_id, license_id, whole_text, n_lines``.

    ``whole_text`` says that the document is the license, ``n_lines`` counts its
    lines that are a known notice.  Documents without either, null and empty
    texts give no row, nor do known texts without a word.  Rows that repeat an
    id count together.
    """
    entire = lambda form: F.replace(form, F.lit("\n"), F.lit(""))
    codes = known.select("license_id", entire(canonical(F.col("text"))).alias("form")).where("form <> ''")
    codes = codes.select("license_id", F.sha2("form", 256).alias("digest")).distinct()
    whole = F.array(F.struct(F.lit(True).alias("entire"), F.sha2(entire(F.col("form")), 256).alias("digest")))
    lines = F.transform(F.split("form", "\n"), lambda x: F.struct(F.lit(False).alias("entire"), F.sha2(x, 256).alias("digest")))
    parts = docs.select("doc_id", canonical(F.col("text")).alias("form")).select("doc_id", F.inline(F.concat(whole, lines)))
    found = parts.join(codes, "digest")
    return found.groupBy("doc_id", "license_id").agg(
        F.max("entire").alias("whole_text"), F.count(F.when(~F.col("entire"), 1)).alias("n_lines")
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licenses and license notices in every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return find_licenses(docs, known_licenses(spark))
