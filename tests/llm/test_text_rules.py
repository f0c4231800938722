"""Line rules, personal data and licences against plain Python."""

import random
import re
import time
from collections import Counter

from loanbook.llm.licence_names import licence_names
from loanbook.llm.licences import CUES, SENTENCES, find_licences, match_rules, sentence_ids
from loanbook.llm.line_frequency import judge_documents, remove_boilerplate
from loanbook.llm.personal_data import find_personal_data, luhn, personal_data

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, host string, hash long"


def plain_counts(text):
    words, covered, seen, repeats = WORD.findall(text), set(), set(), 0
    runs = Counter(zip(words, words[1:], words[2:]))
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        covered |= {i, i + 1, i + 2} if runs[run] > 1 else set()
    for line in text.split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeats, len(covered)


def test_boilerplate_lines_are_taken_out(spark):
    """Made-up pages of two hosts; only one host repeats its footer often enough."""
    def page(host, n, own=60):
        return (n, " ".join(f"{host}{chr(97 + n)}{chr(97 + i % 26)}{i // 26 * 'x'}" for i in range(own)) + "\n\nLast line é")

    rows = []
    for host, pages in (("a", 6), (None, 3)):
        for n in range(pages):
            body = page(host, n)[1]
            rows.append((n, f"{body}\nSeen {n} times!\nend {chr(97 + n)}{host}", host, "clash", n))
    rows += [rows[0], (50, "Seen 9 times\n" * 70, "a", "clash", 0), (51, None, "a", "clash", 0), (None, "", None, "clash", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = remove_boilerplate(docs, most_documents=4)
    assert got.columns == docs.columns
    want = [(n, re.sub("\nLast line é|\nSeen . times!", "", t) if s == "a" else t, s, h, k) for n, t, s, h, k in rows[:10]]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    verdicts = {(r.doc_id, r.kept) for r in judge_documents(docs, most_documents=4).collect()}
    assert {(50, False), (51, False), (None, False)} <= verdicts and (5, True) in verdicts


def test_counts_match_plain_python(spark):
    rng = random.Random(4)
    pieces = ["a", "b", "c", "é🙂", "<x>", "#", " ", "  ", "\n", "\t", "\r\n", " ", "\x0b"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(80))) for _ in range(200)] + [None, "", "\n\n", "a b c " * 400]
    got = judge_documents(spark.createDataFrame([(i, t, None, "clash", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain_counts(texts[r.doc_id] or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_documents_of_boilerplate_are_rejected(spark):
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    shared = " ".join(f"menu{j}" for j in range(60))
    rows = [(i, f"{shared}\n{own(i, 20 if i < 5 else 90)}", "a", "", 0) for i in range(30)]
    rows += [(100 + i, f"{shared.upper()}!\n{own(i, 20)}", "b", "", 0) for i in range(10)]     # rare on its own host
    rows += [(200 + i, own(777, 80), "a", "", 0) for i in range(40)]                             # copies are one text
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [d for d, k in sorted(kept.items()) if not k] == [0, 1, 2, 3, 4]
    assert judge_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), n, m.end(), kind) for n, (kind, rule, valid) in enumerate(rules)
                  for m in re.finditer(rule, text) if valid(m))


def plain_line(line):
    kept = re.sub(r"[^\W_]|[\W_]", lambda m: "0" if m[0].isdecimal() else m[0] if m[0].isalpha() else " ", line.lower())
    return " ".join(kept.split())


def test_verdicts_match_counting_lines_and_do_not_depend_on_corpus_size(spark):
    """Made-up pages of lines that are more or less common on their host."""
    rng = random.Random(8)
    menu = [f"menu {chr(97 + i)} " + " ".join(f"item{chr(97 + j)}" for j in range(20)) for i in range(12)]

    def pages(n, first):
        own = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(rng.randrange(30, 90)))
        return [(first + i, "\n".join([own(), *(line for k, line in enumerate(menu) if rng.random() < 0.5 ** k * 2)]),
                 rng.choice(["a", "a", "a", None]), "clash", 0) for i in range(n)]

    def judged(rows):
        got = judge_documents(spark.createDataFrame(rows, SCHEMA), most_documents=3, most_share=0.1).collect()
        return {r.doc_id: (r.kept, r.removed_lines) for r in got}

    rows = pages(150, 0)
    got = judged(rows)
    for host in ("a", None):
        own = [(i, [plain_line(line) for line in text.split("\n")]) for i, text, h, *_ in rows if h == host]
        uses = Counter(line for _, lines in own for line in set(lines))
        for i, lines in own:
            removed = [line for line in lines if uses[line] > max(3, 0.1 * len(own))]
            words = lambda part: sum(len(line.split()) for line in part)
            counts = plain_counts(rows[i][1])
            failed = counts[0] < 50 or 2 * counts[4] > counts[0]
            assert got[i] == (not failed and 2 * words(removed) <= words(lines), len(removed))
    assert len({kept for kept, _ in got.values()}) == 2
    doubled = judged(rows + [(i + 1000, text.replace("\n", " again\n", 1), *rest) for i, text, *rest in rows])
    assert {i: doubled[i][1] for i in got} == {i: n for i, (_, n) in got.items()}


def test_time_of_personal_data_search_follows_the_length():
    def seconds(unit, size):
        start = time.process_time()
        find_personal_data(unit * (size // len(unit)))
        return time.process_time() - start

    for unit in ("token=", "password:", "@", "a@", "://", "a://", "http", "+1", "+1(", "1", "1.", "1 ", "iban GB82 ", "account 1", "iban", "secret=a "):
        assert seconds(unit, 400_000) < 0.5 + 12 * seconds(unit, 100_000), unit


def test_schemes_are_found_whole():
    text = "s3://bucket/key git+ssh://host/x 12https://a.b ://none averylongschemename://x"
    assert [text[s:e] for s, e, kind in find_personal_data(text) if kind == "url"] == [
        "s3://bucket/key", "git+ssh://host/x", "https://a.b", "averylongschemename://x"]


def test_base_spans_match_plain_patterns():
    rng = random.Random(6)
    # Made-up fragments that touch and overlap one another; no real person's data.
    pieces = ["a", "@", "b.c", ".", "-", "+", "+1 (555) 010-9999", "4111 1111 1111 1111", "10.0.0.1", "300.1.1.1", "7",
              "0001", " ", "é", "🙂", "x@y.zz", "@@", "55555555555554444", "(", "00255"]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        got = [(s, e, k) for s, e, k in find_personal_data(text) if k in ("email", "ip", "card", "phone")]
        assert got == [(s, e, k) for s, _, e, k in plain_spans(text)], text


def test_announced_identifiers_and_odd_rows(spark):
    # Made-up secret, account number and the textbook example of an IBAN.
    text = 'token = "0123456789abcdef0123" see https://example.com/a?b=1. IBAN: GB82 WEST 1234 5698 7654 32, account no 12345678'
    rows = [(1, text, "", "", 0), (None, None, "", "", 0), (2, "", "", "", 0), (3, "1" * 200000 + "@" * 1000, "", "", 0)]
    got = {r.doc_id: [(s.kind, (text if r.doc_id == 1 else "")[s.start:s.end]) for s in r.spans]
           for r in personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: [], 2: [], 3: [], 1: [
        ("secret", "0123456789abcdef0123"), ("url", "https://example.com/a?b=1"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678")]}


def test_account_numbers_end_before_the_next_word():
    # Textbook examples of IBANs and a made-up bank code.
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    for text, want in [(f"IBAN: {british} BIC WESTGB22", [british]), (f"IBAN {german} BIC WESTGB22XXX", [german]),
                       (f"IBAN {british} IBAN {german} EUR", [british, german]), (f"IBAN {british[:-1]}3 BIC", []),
                       (f"IBAN {british[:-1]}3 IBAN {german}", [german])]:
        assert [text[s:e] for s, e, kind in find_personal_data(text) if kind == "iban"] == want, text


def test_licences(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice,
        this list of conditions and the following disclaimer."""
    binary = """ Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    texts = ["Words first.\nLicensed under the Apache License, Version 2.0.", "Released under the MIT License. All rights "
             "reserved.", bsd + binary, bsd, "No licence to drive.", None, "", "x " * 100000 + "\nLicensed under CC BY-NC 4.0."]
    rows = [(i, t, "", "", 0) for i, t in enumerate(texts)]
    got = {r.doc_id: r.licences for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["MIT", "Proprietary"], 2: ["BSD-2-Clause"], 3: [], 4: [], 5: [], 6: [],
                   7: ["CC-BY-NC-4.0"]}


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD_2 = """Copyright (c) 2020, The Authors
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_3 = BSD_2 + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""


def licences(text):
    return match_rules(sentence_ids(text))


def test_original_notices_in_comments():
    notices = {"MIT": MIT, "BSD-2-Clause": BSD_2, "BSD-3-Clause": BSD_3, "Apache-2.0": APACHE, "GPL-3.0-or-later": GPL}
    for licence, notice in notices.items():
        for mark in ("", "# ", "// ", " * ", ";; ", "-- ", "dnl ", "REM "):
            assert licences("".join(f"{mark}{line}\n" for line in notice.split("\n"))) == [licence], (licence, mark)
        assert licences(" ".join(notice.split())) == [licence]
    assert licences("License: Apache-2.0\nLicense: GPL-3.0") == ["Apache-2.0", "GPL-3.0"]
    assert licences("It needs a license. Apache 2.0 is a server.") == []


def test_licence_families_and_tags():
    gnu = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU {}General
        Public License as published by the Free Software Foundation; either version {} of the License, or (at your
        option) any later version. You should have received a copy of the GNU {}General Public License with it."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""
    for text, *want in [
            (gnu.format("", 2, ""), "GPL-2.0-or-later"), (gnu.format("Lesser ", 2.1, "Lesser "), "LGPL-2.1-or-later"),
            (gnu.format("Affero ", 3, "Affero "), "AGPL-3.0-or-later"), (isc, "ISC"),
            ("subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy", "MPL-2.0"),
            ("This file is licensed under the MIT License.", "MIT"), ("## License\n\nMIT", "MIT"),
            ("It is licensed under the Apache License, Version 2.0, as is", "Apache-2.0"), ("GPLv3+", "GPL-3.0-or-later"),
            ("Creative Commons Attribution 4.0", "CC-BY-4.0"), ("creativecommons.org/licenses/by-nc-sa/3.0/", "CC-BY-NC-SA-3.0"),
            ("/* SPDX-License-Identifier: (gpl-2.0-only WITH Linux-syscall-note) OR MIT */", "GPL-2.0", "MIT"),
            ("# SPDX-License-Identifier: EUPL-1.2\n# Words", "EUPL-1.2"), ("SPDX-License-Identifier: CERN-OHL-P-2.0", "CERN-OHL-P-2.0"),
            ("MIT License or MIT-0 License", "MIT", "MIT-0"), ("the GNU General Public License", "GPL"),
            ("GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\nUse with the GNU Affero General Public License, "
             "version 3.\nEND OF TERMS AND CONDITIONS\nMIT License", "GPL-3.0", "MIT"),
            ("He takes artistic licence. Sent cc by mail. The Apache 2.0 server is up.",)]:
        assert licences(text) == want, text


def test_only_declared_licences_count():
    for text, *want in [
            ("This file is not licensed under the MIT License.",), ("The course compares the GPL with the Apache License 2.0.",),
            ("This is no longer distributed under the GNU General Public License.",),
            ("Many students ask what the GNU General Public License means for them today.",),
            ("It is not in the public domain, it is licensed under the GNU GPL.", "GPL"),
            ("We moved on. The code is now available under the terms of the Apache License 2.0.", "Apache-2.0"),
            ("Unlike the GPL, which we know well, the tool is released under the MIT License.", "MIT"),
            ("Licensed under the Apache License, Version 2.0; you may not use it otherwise.", "Apache-2.0"),
            ("Dual licensed: GNU GPL version 2 or the Apache License 2.0.", "GPL-2.0", "Apache-2.0")]:
        assert licences(text) == want, text


def test_licence_cues_cover_all_sentences():
    forms = [form for name, forms in SENTENCES.items() for form in forms if name not in ("textEnd", "bsdAdvertising")]
    assert [form for form in forms + [form for _, form in licence_names()] if not re.search(CUES, form)] == []
