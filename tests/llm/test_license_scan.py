"""Licence notices and their inheritance along paths."""

from revstream.llm.license_scan import NOTICES, license_texts, scan_licenses

APACHE = "Licensed under the Apache License, Version 2.0 (the \"License\");"


def test_notices_and_inheritance(spark):
    # Made-up source files.
    files = [
        ("a/LICENSE", "The MIT licence.\nReleased under the MIT License."), ("a/b/x.py", "print(1)"), ("a/b/c/COPYING.txt", f"# {APACHE}"),
        ("a/b/c/d/e.py", None), ("a/b/c/own.py", "licensed UNDER CC BY-NC 4.0!\ncode"), ("ab/x.py", ""), ("top.py", "x = 1"),
        ("a/bc/y.py", "the license of the work under version"), (None, APACHE), (None, "x"), ("a/b/x.py", "print(1)"),
        ("w/deep.txt", "word " * 30000 + NOTICES[6][1] + " word" * 9), ("w/z", "")]
    df = spark.createDataFrame([(p, t, "clash") for p, t in files], "path string, text string, directory string")
    got = sorted(((r.path, r.own_license, r.license, r.inherited_from) for r in scan_licenses(df).collect()), key=str)
    assert got == sorted([
        ("a/LICENSE", "MIT", "MIT", None), ("a/b/x.py", None, "MIT", "a"), ("a/b/x.py", None, "MIT", "a"),
        ("a/b/c/COPYING.txt", "Apache-2.0", "Apache-2.0", None), ("a/b/c/d/e.py", None, "Apache-2.0", "a/b/c"),
        ("a/b/c/own.py", "CC-BY-NC-4.0", "CC-BY-NC-4.0", None), ("ab/x.py", None, None, None), ("top.py", None, None, None),
        ("a/bc/y.py", None, "MIT", "a"), (None, "Apache-2.0", "Apache-2.0", None), (None, None, None, None),
        ("w/deep.txt", "GPL-3.0", "GPL-3.0", None), ("w/z", None, None, None)], key=str)
    assert scan_licenses(df.limit(0)).count() == 0


def test_every_notice_finds_itself(spark):
    df = spark.createDataFrame([(str(i), f"Some words. {text}. More words.") for i, (_, text) in enumerate(NOTICES)], "path string, text string")
    assert {r.path: r.own_license for r in scan_licenses(df).collect()} == {str(i): name for i, (name, _) in enumerate(NOTICES)}


def test_near_misses_get_their_own_licence(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
           "the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    # Headers made up for the test after the usual wording.
    headers = [
        ("GPL-2.0", gnu.format("General Public License", "2")), ("GPL-3.0", gnu.format("General Public License", "3")),
        ("LGPL-2.1", gnu.format("Lesser General Public License", "2.1")), ("LGPL-3.0", gnu.format("Lesser General Public License", "3")),
        ("AGPL-3.0", gnu.format("Affero General Public License", "3")),
        ("GPL-2.0", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
        ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
                    "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"),
        ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-3.0", "Licensed under CC BY 3.0."), ("Apache-1.1", "Licensed under the Apache License, Version 1.1")]
    df = spark.createDataFrame([(str(i), f"# {text}\nx = 1") for i, (_, text) in enumerate(headers)], "path string, text string")
    assert {r.path: r.own_license for r in scan_licenses(df).collect()} == {str(i): name for i, (name, _) in enumerate(headers)}


def test_licence_files_get_the_licence_of_their_text(spark):
    texts = dict(license_texts())
    assert {"GPL-2.0", "LGPL-2.1", "AGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT"} <= set(texts)
    # The author is made up for the test.
    rows = [(f"{name}/COPYING", f"Copyright (c) 2020 Some Author\n\n{text}") for name, text in texts.items()]
    df = spark.createDataFrame(rows + [(f"{name}/src/x.py", "x = 1") for name in texts], "path string, text string")
    assert {(r.path.split("/")[0], r.license) for r in scan_licenses(df).collect()} == {(name, name) for name in texts}
