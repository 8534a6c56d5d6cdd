"""Licence notices wherever they stand in a text. All texts are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from linetally.llm import licenses

WORDS = [f"w{k}" for k in range(400)]


def _prose(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


MIT, APACHE = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
CASES = {
    "alone": (APACHE, {"apache"}), "last line": (f"w1 w2 w3 w4 w5\n{MIT}", {"mit"}),
    "inside a long line": (f"{_prose(1, 300)} {MIT} {_prose(2, 300)}", {"mit"}),
    "two in a line": (f"Files: {MIT} Data: {APACHE}", {"mit", "apache"}),
    "dual": ("This crate is licensed under the Apache License, Version 2.0 or released under the MIT License, at your option.", {"mit", "apache"}),
    "wrapped": ("# Permission is hereby granted, free of\n# charge, to any person obtaining a copy of\n# this software and associated\n# documentation files", {"mit"}),
    "identifier": ("// SPDX-License-Identifier: MIT", {"mit"}), "identifier of another": ("SPDX-License-Identifier: GPL-3.0-or-later\nint x;", {"gpl"}),
    "lesser": ("This library is licensed under the GNU Lesser General Public License.", {"lgpl"}),
    "public domain": ("This is free and unencumbered software released into the public\ndomain.", {"public-domain"}),
    "not commercial": ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}), "attribution": ("Licensed under CC BY 4.0.", {"cc-by"}),
    "eclipse": ("This program is made available under the terms of the Eclipse Public License v. 2.0.", set()),
    "proprietary": ("Copyright 2020. All rights reserved.", set()), "prose": ("She had no licence to drive and asked for permission to walk.", set()),
    "missing": (None, set()), "empty": ("", set()), "blank": (" \n\t", set())}


@pytest.fixture(scope="module")
def found(spark):
    wrapped = CASES["wrapped"][0]
    # Many notices beside little prose: none may hide another.
    rows = [(name, text) for name, (text, _) in CASES.items()] + [(f"prose {k}", _prose(k)) for k in range(300)]
    rows += [(f"more {k}", f"{wrapped}\n{_prose(k)}") for k in range(40)] + [("alone", APACHE)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "name string, text string, words string").repartition(4)
    from linetally.llm.rows import keyed_rows

    named = keyed_rows(docs)
    got = licenses.find_licences(named).join(named.select("__row", "name"), "__row").collect()
    families: dict[str, set[str]] = {}
    for r in got:
        families.setdefault(r.name, set()).add(r.family)
    return families


@pytest.mark.parametrize("name", CASES)
def test_families(found, name):
    assert found.get(name, set()) == CASES[name][1]


def test_prose_has_none_and_wrapped_notices_are_all_found(found):
    assert not [name for name in found if name.startswith("prose")]
    assert all(found.get(f"more {k}") == {"mit"} for k in range(40))


def test_every_template_is_found(spark):
    rows = [(family, text) for family, text in licenses.template_texts()]
    docs = spark.createDataFrame([(k, f, t) for k, (f, t) in enumerate(rows)], "doc_id long, want string, text string")
    from linetally.llm.rows import keyed_rows

    named = keyed_rows(docs)
    got = licenses.find_licences(named).join(named.select("__row", "doc_id"), "__row").collect()
    assert {(r.doc_id, r.family) for r in got} == {(k, f) for k, (f, _) in enumerate(rows)}


def test_time_grows_with_the_length_of_a_line(spark):
    def seconds(words: int) -> float:
        start = time.perf_counter()
        docs = spark.createDataFrame([(k, f"{_prose(k, words)} licensed {_prose(k + 9, words)} {MIT}") for k in range(2)], "doc_id long, text string")
        assert {r.family for r in licenses.find_licences(docs).collect()} == {"mit"}
        return time.perf_counter() - start
    seconds(10)
    assert seconds(200_000) < 10 * seconds(2_000) + 20


def test_empty_table(spark):
    assert licenses.find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
