"""Finds licence notices and identifier tags in texts and evaluates licence expressions.

An Aho-Corasick automaton finds all phrases and tags in one pass over a text. The expression after an
identifier tag is parsed with a shunting-yard parser for AND, OR and WITH.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardflow.llm.rows import read_corpus, text_slices

# Names whose words stand together in a text, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Phrases of notice texts, with their labels and how surely each tells the licence.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 0.95),
    "redistribution and use in source and binary forms": ("bsd", 0.95),
    "bsd license": ("bsd", 0.8),
    "mozilla public license": ("mpl", 0.9),
    "lesser general public license": ("lgpl", 0.9),
    "affero general public license": ("agpl", 0.9),
    "creative commons attribution": ("cc-by", 0.9),
    "released into the public domain": ("public-domain", 0.9),
    "all rights reserved": ("reserved", 0.5),
    "licensed under the apache license version 2 0": ("apache", 0.95),
    "general public license as published by the free software foundation": ("gpl", 0.95),
    "permission to use copy modify and or distribute this software for any purpose": ("isc", 0.95),
    "this software is provided as is without any express or implied warranty": ("zlib", 0.7),
    "this is free and unencumbered software released into the public domain": ("unlicense", 0.95),
    "boost software license": ("bsl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "artistic license": ("artistic", 0.8),
    "cc0 1 0 universal": ("cc0", 0.95),
}
# SPDX identifiers of common licences, by the label that names and notices use.
IDENTIFIERS = {
    "agpl": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-1.0", "Apache-1.1", "Apache-2.0"],
    "artistic": ["Artistic-1.0", "Artistic-2.0"],
    "bsd": ["0BSD", "BSD-1-Clause", "BSD-2-Clause", "BSD-2-Clause-Patent", "BSD-3-Clause", "BSD-3-Clause-Clear", "BSD-4-Clause"],
    "bsl": ["BSL-1.0"],
    "cc-by": ["CC-BY-3.0", "CC-BY-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-ND-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0"],
    "cc0": ["CC0-1.0"],
    "epl": ["EPL-1.0", "EPL-2.0"],
    "gpl": ["GPL-1.0-only", "GPL-1.0-or-later", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "isc": ["ISC"],
    "lgpl": ["LGPL-2.0-only", "LGPL-2.0-or-later", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "mit": ["MIT", "MIT-0"],
    "mpl": ["MPL-1.0", "MPL-1.1", "MPL-2.0", "MPL-2.0-no-copyleft-exception"],
    "python": ["PSF-2.0", "Python-2.0"],
    "unlicense": ["Unlicense"],
    "zlib": ["Zlib"],
}
LABELS = {identifier.lower(): label for label, known in IDENTIFIERS.items() for identifier in known}
OWN_LICENSE = "licenseref-"  # begins identifiers of licences that a project defines itself
NAME_SURENESS = 0.8
TAG = "spdx-license-identifier:"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
EXPRESSION = re.compile(r"[ \t]*([A-Za-z0-9.+:() \t-]+)")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
RESULT = (
    "doc_id {id}, n_words long, places array<struct<label: string, first_word: long>>, "
    "notices array<string>, expressions array<struct<start: long, text: string, labels: array<string>, choice: boolean, families: array<string>>>, score double"
)


def license_label(identifier: str) -> str | None:
    """The label of a lower-case licence identifier; None if it is not one. A final ``+`` means "or later"."""
    return identifier if identifier.startswith(OWN_LICENSE) else LABELS.get(identifier.removesuffix("+"))


def parse_expression(text: str) -> tuple[list[str], bool] | None:
    """The licences of an expression and whether it offers a choice; None if it is malformed or names no known licence.

    ``WITH`` binds an exception to the licence before it and names no licence of its own. ``AND`` binds
    more tightly than ``OR``. Text after a complete expression is not part of it.
    """
    values: list[tuple[frozenset[str], bool]] = []
    waiting: list[str] = []

    def apply() -> None:
        op = waiting.pop()
        (b, choice_b), (a, choice_a) = values.pop(), values.pop()
        values.append((a, choice_a) if op == "with" else (a | b, choice_a or choice_b or op == "or"))

    operand = True
    for token in re.findall(r"[()]|[^\s()]+", text.lower()):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in PRECEDENCE and (license_label(token) or waiting[-1:] == ["with"]):
            values.append((frozenset([token]), False))
            operand = False
        elif not operand and token in PRECEDENCE:
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    if operand or "(" in waiting:
        return None
    while waiting:
        apply()
    licences, choice = values[0]
    return sorted(licences), choice


class LicenseScanner:
    """One automaton for all names, notices and tags; built once per task."""

    def __init__(self) -> None:
        import ahocorasick

        self.phrases, self.tags = ahocorasick.Automaton(), ahocorasick.Automaton()
        for phrase in {**NAMES, **NOTICES}:
            self.phrases.add_word(f" {phrase} ", phrase)
        self.tags.add_word(TAG, TAG)
        self.phrases.make_automaton()
        self.tags.make_automaton()

    def scan(self, text: str, lower: str) -> tuple[int, list[dict], list[str], list[dict], float]:
        """Evidence in ``text``; ``lower`` is the same text with A to Z in lower case."""
        words = WORD.findall(lower)
        spaced = f" {' '.join(words)} "
        places, notices, doubt, at, nr = [], set(), 1.0, 0, 0
        for begin, phrase in sorted((end - len(phrase) - 1, phrase) for end, phrase in self.phrases.iter(spaced)):
            nr, at = nr + spaced.count(" ", at, begin), begin
            if phrase in NAMES:
                places.append({"label": NAMES[phrase], "first_word": nr})
                doubt *= 1 - NAME_SURENESS
            else:
                label, sureness = NOTICES[phrase]
                notices.add(label)
                doubt *= 1 - sureness
        expressions = []
        for end, _ in self.tags.iter(lower):
            found = EXPRESSION.match(text, end + 1)
            parsed = parse_expression(found[1]) if found else None
            if parsed:
                expressions.append({"start": found.start(1), "text": found[1].strip(), "labels": parsed[0], "choice": parsed[1], "families": [license_label(i) for i in parsed[0]]})
                doubt = 0.0
        return len(words), places, sorted(notices), expressions, 1 - doubt


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence evidence in every whole text, one row per input row.

    Returns ``doc_id``, ``n_words``, ``places`` (licence names and the word where each starts, from 0),
    ``notices`` (labels of notice phrases), ``expressions`` (tags' expressions with their licences, whether
    they offer a choice, and the labels that names and notices have for these licences) and ``score`` (0 without evidence, 1 with a valid tag). Letters A to Z
    match in either case. A NULL text counts as empty; other columns are ignored.
    """
    schema = RESULT.format(id=docs.schema[id_col].dataType.simpleString())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = None
        for b in text_slices(batches, "text"):
            scanner = scanner or LicenseScanner()
            texts = b.column("text").fill_null("")
            found = list(zip(*map(scanner.scan, texts.to_pylist(), pc.ascii_lower(texts).to_pylist())))
            place = pa.struct([("label", pa.string()), ("first_word", pa.int64())])
            expression = pa.struct([("start", pa.int64()), ("text", pa.string()), ("labels", pa.list_(pa.string())), ("choice", pa.bool_()), ("families", pa.list_(pa.string()))])
            types = [pa.int64(), pa.list_(place), pa.list_(pa.string()), pa.list_(expression), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), *(pa.array(c, t) for c, t in zip(found, types))], names=["doc_id", "n_words", "places", "notices", "expressions", "score"]
            )

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many licence names it has, where they stand, and all licence labels found."""
    first, own = F.col("places.first_word"), F.array_distinct("places.label")
    labels = F.array_union(F.array_union(own, F.col("notices")), F.flatten("expressions.families"))
    return scan_licenses(read_corpus(spark, tables_dir)).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        "score",
    )
