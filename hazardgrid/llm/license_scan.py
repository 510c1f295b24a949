"""Licence texts and notices, recognised by the digest of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import with_computed_once

# Licence notices as projects write them, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This work is licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This work is licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Released under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-3.0-or-later", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

{0}Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

{1}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{2}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT {3} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ENDORSE = """
{}Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
# With numbered and plain lists, and one or several holders.
BSD = [
    (name, _BSD.format(one, two, third, holder))
    for one, two, three in (("1. ", "2. ", "3. "), ("", "", "")) for holder in ("HOLDER", "HOLDERS")
    for name, third in (("BSD-2-Clause", ""), ("BSD-3-Clause", _ENDORSE.format(three)))
]

# Whole licences short enough to be written out, as published.
LICENCES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
3. This notice may not be removed or altered from any source distribution."""),
]

# Spellings that mean the same, applied to whole lower-case words.
SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("non infringement", "noninfringement"), ("organisation", "organization"), ("acknowledgement", "acknowledgment"),
    ("v 2", "version 2"), ("v2", "version 2"), ("v3", "version 3"), ("gnu gpl", "gnu general public license"),
    ("copyright owner", "copyright holder"), ("copyright owners", "copyright holders"), ("https", "http"),
]

# Titles above licences whose text doesn't contain its name.
_TITLE = (
    r"(?i)\A(?:\W*(?:the )?(?:(?:mit|isc|zlib|expat|x11|0bsd|(?:(?:new|modified|revised|simplified|[023][- ]clause) )?bsd(?:[- ](?:[023]|zero|two|three)[- ]clause)?) )?"
    r"licen[cs]e(?: \([\w -]+\))?[^\w\n]*\n)+(?=\W*\w)")
# A line that states a copyright, by its year, sign or holder, not one of a licence's text that happens to begin with the word.
_COPYRIGHT = (
    r"(?m)^\W*(?:(?i:copyright)\b(?=[^\n]*(?:\([cC]\)|©|\b(?:19|20)\d\d\b))|Copyright:? +(?:by +|the +)?[\p{Lu}<\[{]"
    r"|\([cC]\) *(?:(?i:copyright)\b|[<\[]?(?:19|20)\d\d\b)|©|(?i:all rights reserved)\W*$)[^\n]*$")
#: Letters of a paragraph by which it is taken for the start of a licence.
OPENING = 12

#: Openings by which paragraphs are chosen before they are joined with a catalogue; with more of them, all are joined.
MAX_OPENINGS = 1000

#: Longest text of a catalogue entry; the catalogue goes to every task.
MAX_CATALOGUE_BYTES = 32 << 20


def canonical(text: Column) -> Column:
    """Lower-case words between single spaces, without a title and copyright lines and with one spelling for each term."""
    kept = F.regexp_replace(F.regexp_replace(text, _COPYRIGHT, ""), _TITLE, "")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, term in SPELLINGS:
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {term} "))
    return F.trim(F.regexp_replace(words, " neither the names? of .{1,100}? nor the names of ", " neither the name of the copyright holder nor the names of "))


def _paragraphs(text: Column) -> Column:
    return F.split(text, r"\n[^\S\n]*\n\s*")


def long_licences() -> list[tuple[str, str]]:
    """Licences kept as published, whole, without the advice after their terms, and from the preamble on (the lines above name changing addresses)."""
    found = []
    for file in sorted((files(__package__) / "licences").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        name, end = file.name.removesuffix(".txt"), "END OF TERMS AND CONDITIONS"
        terms = text[:text.index(end) + len(end)] if end in text else text
        forms = {text, terms, terms.removesuffix(end)}
        found += [(name, form) for form in sorted(forms | {form[form.index("Preamble"):] for form in forms if "Preamble" in form})]
    return found


def _runs(docs: DataFrame, catalogue: DataFrame, known: DataFrame, small: bool) -> DataFrame:
    """Licences that are several paragraphs of a longer document, the longest at each start."""
    texts = catalogue.select("license", canonical(F.col("text")).alias("form"), F.filter(F.transform(_paragraphs(F.col("text")), canonical), lambda p: p != "")[0].alias("first"))
    entry = F.struct(F.length("form").alias("chars"), F.sha2("form", 256).alias("digest"), "license")
    starts = texts.where("form != '' and first is not null").groupBy(F.substring("first", 1, OPENING).alias("opening")).agg(F.collect_set(entry).alias("texts"))
    openings = [r.opening for r in starts.select("opening").limit(MAX_OPENINGS + 1).collect()]
    longest = texts.agg(F.max(F.length("form"))).first()[0] or 0
    opening = lambda form: F.substring(form, 1, OPENING)
    begins = lambda form: opening(form).isin(openings) if len(openings) <= MAX_OPENINGS else form != ""

    # Known whole texts are left out, and the others hashed, before there is a row for each start.
    several = with_computed_once(docs.where(F.size(_paragraphs(F.col("text"))) > 1), forms=F.transform(_paragraphs(F.col("text")), canonical))
    several = several.where(F.exists("forms", begins)).withColumn("digest", F.sha2(canonical(F.col("text")), 256)).drop("text")
    at = F.filter(F.sequence(F.lit(0), F.size("forms") - 1), lambda k: begins(F.get("forms", k)))
    begun = several.join(known, "digest", "left_anti").select("doc_id", "forms", F.explode(at).alias("position"))
    # No run is longer than the longest text of the catalogue.
    following = F.slice("forms", F.col("position") + 1, F.size("forms"))
    rest = F.substring(F.array_join(F.filter(following, lambda p: p != ""), "\n"), 1, longest + 1)
    begun = begun.select("doc_id", "position", opening(F.get("forms", "position")).alias("opening"), rest.alias("rest"))
    # The run ends with a paragraph and has more than one.
    part = lambda t: F.substring(F.col("rest"), F.lit(1), t["chars"])
    whole = lambda t: (F.substring(F.col("rest"), t["chars"] + 1, F.lit(1)).isin("", "\n") & part(t).contains("\n")
                       & (F.sha2(F.translate(part(t), "\n", " "), 256) == t["digest"]))
    found = begun.join(F.broadcast(starts) if small else starts, "opening").select("doc_id", "position", F.array_max(F.filter("texts", whole)).alias("best"))
    return found.where("best is not null").select("doc_id", "best.license", F.lit("paragraphs").alias("unit"), "position", "best.digest")


def known_digests(texts: DataFrame) -> DataFrame:
    """Digests of a catalogue with columns ``license`` and ``text``, one per distinct canonical text."""
    form = texts.select("license", canonical(F.col("text")).alias("form")).where("form != ''")
    return form.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("license").alias("license"))


def license_matches(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Each place of ``docs`` whose entire text is a known licence or notice.

    Compared are whole documents, paragraphs (between blank lines), runs of
    paragraphs in longer documents, and lines.
    Returns ``doc_id``, ``license``, ``unit`` (document, paragraph, paragraphs or line),
    ``position`` (of the unit in the document, from 0) and the canonical
    ``digest``. A document that is one line is compared once. Null and empty texts match nothing; repeated
    rows match each for itself. ``catalogue`` (``license``, ``text``) replaces the
    built-in one. It is broadcast only below ``MAX_CATALOGUE_BYTES``.
    """
    spark = docs.sparkSession
    if catalogue is None:
        catalogue = spark.createDataFrame(NOTICES + LICENCES + BSD + long_licences(), "license string, text string")
    known = known_digests(catalogue)
    small = (catalogue.agg(F.sum(F.length("license") + 64)).first()[0] or 0) <= MAX_CATALOGUE_BYTES
    if small:
        known = F.broadcast(known)

    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    paragraphs = _paragraphs(F.col("text"))
    lines = F.split("text", "\n")
    unit = lambda name: lambda text, at: F.struct(F.lit(name).alias("unit"), at.alias("position"), text.alias("part"))
    units = F.concat(
        F.array(unit("document")(F.col("text"), F.lit(0))),
        F.when(F.size(paragraphs) > 1, F.transform(paragraphs, unit("paragraph"))).otherwise(F.array()),
        F.when(F.size(lines) > 1, F.transform(lines, unit("line"))).otherwise(F.array()),
    )
    parts = docs.select("doc_id", F.inline(units))
    digests = parts.select("doc_id", "unit", "position", F.sha2(canonical(F.col("part")), 256).alias("digest"))
    found = digests.join(known, "digest").select("doc_id", "license", "unit", "position", "digest")
    return found.unionByName(_runs(docs, catalogue, known, small))
