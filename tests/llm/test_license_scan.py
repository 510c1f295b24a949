"""Licence texts under other spellings, line breaks and copyright lines; near misses don't match."""

import textwrap
from importlib.resources import files

from hazardgrid.llm import license_scan
from hazardgrid.llm.license_scan import BSD, LICENCES, license_matches


def found(docs, **options):
    return sorted((r.doc_id, r.license, r.unit, r.position) for r in license_matches(docs, **options).collect())


def test_spellings_lines_and_near_misses(make_docs, odd_rows):
    mit = dict(LICENCES)["MIT"]
    broken = "MIT License text below.\n\nCopyright (c) 2020 Somebody\n" + mit.upper().replace(",", " ,").replace("NONINFRINGEMENT", "NON-INFRINGEMENT")
    docs = make_docs(
        *odd_rows, (20, f"Copyright 1999 A, B\n{mit}"), (21, broken), (22, mit.replace("without restriction", "with restriction")),
        (23, "intro\nReleased under the M.I.T licence\nreleased under the mit LICENCE!\nend"), (24, "SPDX-License-Identifier: MIT"), (24, "SPDX-License-Identifier: MIT"))
    assert found(docs) == [(20, "MIT", "document", 0), (21, "MIT", "paragraph", 1), (23, "MIT", "line", 2), *[(24, "MIT", "document", 0)] * 2]
    assert found(docs.limit(0)) == []


def test_own_catalogue(spark, make_docs):
    catalogue = spark.createDataFrame([("House", "Use it at home."), ("House", "use it, at HOME"), ("Null", None)], "license string, text string")
    assert found(make_docs((1, "Use it at home!"), (2, None)), catalogue=catalogue) == [(1, "House", "document", 0)]
    assert found(make_docs((1, "Use it at home!")), catalogue=catalogue.limit(0)) == []


def test_files_as_published(make_docs):
    wrap = lambda text, width: "\n\n".join(textwrap.fill(p, width) for p in text.split("\n") if p)
    mit, isc = (wrap(dict(LICENCES)[name], 78) for name in ("MIT", "ISC"))
    # One line of this wrapping begins with "copyright notice and this permission notice".
    isc = isc.replace("above copyright", "above\ncopyright")
    bsd = wrap(dict(BSD)["BSD-3-Clause"], 79).replace("the copyright holder nor", "Some Company nor")
    published = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("hazardgrid.llm") / "licences").iterdir()}
    assert len(published) == 6
    docs = [
        ("MIT", f"MIT License\n\nCopyright (c) 2020 Somebody\n\n{mit}\n"), ("ISC", f"ISC License\n\nCopyright (c) 2020, Somebody\n\n{isc}"),
        ("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n{bsd}"), *sorted(published.items())]
    rows = [(k, text) for k, (_, text) in enumerate(docs)] + [(50 + k, f"A tool.\n\n{text}\n\nThe end.") for k, (_, text) in enumerate(docs)]
    got = found(make_docs(*rows))
    assert [(k, name) for k, name, unit, _ in got if unit == "document"] == [(k, name) for k, (name, _) in enumerate(docs)]
    assert {(k - 50, name) for k, name, unit, _ in got if unit == "paragraphs"} == {(k, name) for k, (name, _) in enumerate(docs)}


def test_many_starts_in_one_text(make_docs):
    """Made-up paragraphs that begin as a licence does; the real one stands after them."""
    mit = "\n\n".join(p for p in dict(LICENCES)["MIT"].split("\n") if p)
    starts = "\n\n".join(f"Permission is hereby granted, free of charge, to reader {k} to go on." for k in range(3000))
    got = found(make_docs((1, f"{starts}\n\n{mit}\n\nThe end.")))
    assert ("MIT", 3000) in {(name, position) for _, name, _, position in got}


def test_catalogue_with_many_openings(make_docs, monkeypatch):
    docs = make_docs((1, "Intro.\n\n" + wrapped("ISC") + "\n\nThe end."), (2, "a\n\n\n\nb"), (3, None))
    want = found(docs)
    monkeypatch.setattr(license_scan, "MAX_OPENINGS", 1)
    assert found(docs) == want and {r[2] for r in want} == {"paragraphs"}


def wrapped(name):
    return "\n\n".join(textwrap.fill(p, 78) for p in dict(LICENCES)[name].split("\n") if p)
