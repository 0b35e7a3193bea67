"""Finding license wording with template markup.

A template is the wording of a license or notice in which some regions may vary:

* ``<<optional>> ... <</optional>>`` may be left out, and may hold other regions;
* ``<<var NAME MIN-MAX>>`` stands for any MIN to MAX words, such as a holder;
* ``<<number MIN-MAX>>`` stands for MIN to MAX words that begin with a digit, such as a version.

Each template is compiled into an automaton over words. It accepts a passage whose mandatory words
all stand there, in order and with nothing between them. Case and punctuation don't count.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from chainsignals.llm.text import map_texts, plain_words, read_corpus

#: Phrases that name a license or reserve rights wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Wording of common licenses and of the notices that refer to them, with their labels.
TEMPLATES = [
    ("mit", """<<optional>>Copyright <<optional>>(c)<</optional>> <<var holder 1-12>><</optional>>
        <<optional>>All rights reserved.<</optional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<optional>>(including the next paragraph)<</optional>>
        shall be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        <<optional>>NONINFRINGEMENT<</optional>> <<optional>>NON-INFRINGEMENT<</optional>>.
        IN NO EVENT SHALL <<var holders 1-20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION
        OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
    ("mit", """<<optional>><<var work 1-4>> is<</optional>> <<optional>>released<</optional>> <<optional>>licensed<</optional>>
        under the <<optional>>terms of the<</optional>> MIT License"""),
    ("apache", """Licensed under the Apache License, Version <<number 1-2>>
        <<optional>>(the "License"); you may not use this file except in compliance with the License<</optional>>"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:
        <<number 0-1>> Redistributions of source code must retain the above copyright notice
        <<optional>>immediately at the beginning of the file, without modification<</optional>>, this list of conditions
        and the following disclaimer.
        <<number 0-1>> Redistributions in binary form must reproduce the above copyright notice, this list of conditions
        and the following disclaimer in the documentation and/or other materials provided with the distribution.
        <<optional>><<number 0-1>> All advertising materials mentioning features or use of this software must display the
        following acknowledgement: This product includes software developed by <<var holder 1-20>><</optional>>
        <<optional>><<number 0-1>> Neither the name of <<var holder 1-20>> nor the names of <<var whose 1-6>> contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.<</optional>>
        <<optional>><<number 0-1>> The name of <<var holder 1-20>> may not be used to endorse or promote products derived
        from this software without specific prior written permission.<</optional>>
        THIS SOFTWARE IS PROVIDED BY <<var holders 1-20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
        IN NO EVENT SHALL <<var holders 1-20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
        CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
        DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
        STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
        EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""),
    ("bsd", "Licensed under the <<optional>>terms of the<</optional>> <<var clauses 0-3>> BSD <<var clauses 0-3>> License"),
    ("gpl", """<<optional>>This <<var work 1-3>> is<</optional>> licensed under the
        <<optional>>terms of the<</optional>> GNU <<optional>>Lesser<</optional>> <<optional>>Affero<</optional>>
        General Public License <<optional>>version <<number 1-2>><</optional>>"""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        <<optional>>Lesser<</optional>> <<optional>>Affero<</optional>> General Public License as published by the
        Free Software Foundation"""),
    ("cc-by", """<<optional>>This <<var work 1-3>> is<</optional>> licensed under <<optional>>a<</optional>>
        <<optional>>the<</optional>> Creative Commons Attribution <<var terms 0-4>> <<optional>>International<</optional>> License"""),
    ("cc-by-nc", "Licensed under CC BY-NC <<optional>><<number 2-2>><</optional>>"),
    ("cc-by-sa", "Licensed under CC BY-SA <<optional>><<number 2-2>><</optional>>"),
    ("isc", """Permission to use, copy, modify, and<<optional>>/or<</optional>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <<var holder 1-20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<var holder 1-20>> BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
        THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("isc", "Licensed under the <<optional>>terms of the<</optional>> ISC License"),
    ("mpl", """This Source Code Form is subject to the terms of the Mozilla Public License, v. <<number 1-2>>. If a copy of the MPL
        was not distributed with this file, You can obtain one at"""),
    ("mpl", """Licensed under the <<optional>>terms of the<</optional>> Mozilla Public License
        <<optional>><<var version 0-1>> <<number 1-2>><</optional>>"""),
    ("epl", """This program and the accompanying materials are made available under the terms of the Eclipse Public License
        <<optional>><<var version 0-1>> <<number 1-2>><</optional>>"""),
    ("zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software.
        Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
        it and redistribute it freely, subject to the following restrictions:
        <<number 0-1>> The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated
        but is not required.
        <<number 0-1>> Altered source versions must be plainly marked as such, and must not be misrepresented as being the
        original software.
        <<number 0-1>> This notice may not be removed or altered from any source distribution."""),
    ("boost", "Distributed under the Boost Software License, Version <<number 1-2>>"),
    ("unlicense", """This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
        or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
        In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
        interest in the software to the public domain. We make this dedication for the benefit of the public at large and to
        the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in
        perpetuity of all present and future rights to this software under copyright law.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
        WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
        LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("cc0", """To the extent possible under law, <<var holder 1-20>> <<optional>>has<</optional>> <<optional>>have<</optional>> waived all
        copyright and related or neighboring rights to <<var work 1-12>>"""),
]

_MARKUP = re.compile(r"<<(/?optional|(?:var \w+|number) \d+-\d+)>>")


@dataclass
class Automaton:
    """States are numbers from 0; ``last`` accepts. A state's word, wild and free moves lead on.

    A wild move goes to the next state, by any word, or if its value is true by a number only.
    """

    label: str
    words: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    wild: dict[int, bool] = field(default_factory=dict)
    free: dict[int, list[int]] = field(default_factory=dict)
    #: The longest run of mandatory words; a text without it can't match.
    anchor: bytes = b""

    @property
    def last(self) -> int:
        return len(self.words) - 1

    def add(self, word: bytes | None, number: bool = False) -> None:
        """A new last state, reached from the last one by a word, or by a wild move for None."""
        if word is None:
            self.wild[self.last] = number
        else:
            self.words[-1][word] = self.last + 1
        self.words.append({})

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that free moves reach from them."""
        todo, done = list(states), set(states)
        while todo:
            new = [s for s in self.free.get(todo.pop(), ()) if s not in done]
            done.update(new)
            todo += new
        return done

    def match(self, words: list[bytes], start: int) -> int:
        """Where the longest accepted passage from ``start`` ends, or ``start`` if there is none."""
        states, end = self.reach({0}), start
        for i in range(start, len(words)):
            moved = {self.words[s][words[i]] for s in states if words[i] in self.words[s]}
            digit = words[i][:1].isdigit()
            moved |= {s + 1 for s in states if s in self.wild and (digit or not self.wild[s])}
            if not moved:
                break
            states = self.reach(moved)
            if self.last in states:
                end = i + 1
        return end


def compile_template(label: str, markup: str) -> Automaton:
    """The automaton of a template; bad nesting or a template without mandatory words is an error."""
    made, opened, run, runs = Automaton(label), [], [], [[]]
    for i, part in enumerate(_MARKUP.split(markup)):
        if i % 2 == 0:
            for word in plain_words(part.encode()):
                made.add(word)
                if not opened:
                    run.append(word)
            continue
        runs.append(run)
        run = []
        if part == "optional":
            opened.append(made.last)
        elif part == "/optional":
            if not opened:
                raise ValueError(f"{label}: a region ends that didn't begin")
            made.free.setdefault(opened.pop(), []).append(made.last)
        else:
            least, most = map(int, part.split()[-1].split("-"))
            skips = []
            for n in range(most):
                if n >= least:
                    skips.append(made.last)
                made.add(None, part.startswith("number"))
            for state in skips:
                made.free.setdefault(state, []).append(made.last)
    made.anchor = b" ".join(max([*runs, run], key=lambda r: len(b" ".join(r))))
    if opened or not made.anchor:
        raise ValueError(f"{label}: an unclosed region or no mandatory words")
    return made


def places(phrase: bytes, joined: bytes) -> list[int]:
    """Word positions where a phrase stands in words that have one space before, between and after."""
    found, at, word, since = [], joined.find(b" " + phrase + b" "), 0, 0
    while at >= 0:
        word += joined.count(b" ", since, at)
        found.append(word)
        since, at = at, joined.find(b" " + phrase + b" ", at + 1)
    return found


def passages(automaton: Automaton, words: list[bytes], joined: bytes) -> list[tuple[int, int]]:
    """Accepted passages (start, stop), the longest from the left, which don't overlap.

    Matching starts only at words near a place of the anchor: it can't start after the anchor, and no
    further before it than the automaton is long.
    """
    found, done = [], 0
    for anchor in places(automaton.anchor, joined):
        for start in range(max(done, anchor - automaton.last), anchor + 1):
            stop = automaton.match(words, start)
            if stop > anchor:
                found.append((start, stop))
                done = stop
                break
    return found


def scan(text: bytes, phrases: dict[bytes, str], automata: list[Automaton]) -> tuple:
    """Phrase places, labels and the share of words in any phrase or passage."""
    words = plain_words(text)
    joined = b" " + b" ".join(words) + b" "
    starts, base, labels, spans = [], set(), set(), []
    for phrase, label in phrases.items():
        if at := places(phrase, joined):
            starts += at
            base.add(label)
            spans += [(a, a + phrase.count(b" ") + 1) for a in at]
    for automaton in automata:
        for start, stop in passages(automaton, words, joined):
            labels.add(automaton.label)
            spans.append((start, stop))
    covered, end = 0, 0
    for start, stop in sorted(spans):
        covered += max(0, stop - max(start, end))
        end = max(end, stop)
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(base | labels)), covered / len(words) if words else 0.0,
    )


def find_licenses(docs: DataFrame, templates=TEMPLATES, phrases=PHRASES) -> DataFrame:
    """For every row of ``docs``: doc_id and what license wording its whole text has.

    n_words; n_base (places of the fixed phrases), first_word and last_word (their smallest and
    largest start, null without one); base_labels and labels (with those of templates), sorted and
    joined by commas; score (the share of words in such wording). Null texts have no words. Repeated
    rows stay.
    """
    fixed = {b" ".join(plain_words(p.encode())): label for p, label in phrases.items()}

    def start() -> Callable[[bytes], tuple]:
        automata = [compile_template(label, markup) for label, markup in templates]
        return lambda text: scan(text, fixed, automata)

    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return map_texts(docs, "text", ["doc_id"], fields, start)


def licenses_of_documents(spark, root: str) -> DataFrame:
    """License wording in every document of a corpus."""
    return find_licenses(read_corpus(spark, root))
